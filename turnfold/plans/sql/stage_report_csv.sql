-- uses: session_report
SELECT * FROM session_report
