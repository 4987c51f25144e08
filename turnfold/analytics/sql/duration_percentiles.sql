-- uses: session_facts
SELECT
    load_date,
    canal,
    len(sorted) AS sessions,
    sorted[(sessions * 50 + 99) // 100] AS p50,
    sorted[(sessions * 90 + 99) // 100] AS p90,
    sorted[(sessions * 99 + 99) // 100] AS p99,
    sorted[-1] AS max_seconds
FROM (SELECT load_date, canal, list(seconds ORDER BY seconds) AS sorted FROM session_facts GROUP BY ALL)
