-- uses: session_report
-- with: delivered_entries = line_entries
SELECT * FROM session_report
