-- uses: session_report
-- with: delivered_entries = legacy_entries
SELECT * FROM session_report
