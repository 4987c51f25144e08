-- uses: report_in_target_form
SELECT * EXCLUDE (load_date) FROM report_in_target_form
