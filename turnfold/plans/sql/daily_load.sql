-- uses: report_in_target_form
SELECT * FROM loaded_sessions
UNION ALL
SELECT * EXCLUDE (load_date) FROM report_in_target_form WHERE load_date = DATE '2024-01-15'
