-- uses: distinct_turns
SELECT
    date_trunc('hour', timestamp) AS hour_start,
    canal,
    count(*) AS turns,
    count(DISTINCT sessionid) AS sessions,
    count(*) FILTER (intent_name = 'FallbackIntent') AS fallbacks,
    count(*) FILTER (intent_name = 'asesorEnLinea') AS transfers
FROM distinct_turns
GROUP BY ALL
