-- uses: session_report
SELECT * REPLACE (
    strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') AS timestamp, year::VARCHAR AS year, month::VARCHAR AS month
)
FROM session_report
