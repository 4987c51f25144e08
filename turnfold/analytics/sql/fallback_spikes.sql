-- uses: distinct_entries
WITH hours AS (
    SELECT
        configuration_name,
        date_trunc('hour', timestamp) AS hour_start,
        count(*) AS entries,
        count(*) FILTER (intent_name = 'FallbackIntent') AS fallbacks
    FROM distinct_entries
    WHERE configuration_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(fallbacks) OVER past / sum(entries) OVER past AS baseline,
    (fallbacks >= 5 AND fallbacks * sum(entries) OVER past > 2 * entries * sum(fallbacks) OVER past) IS TRUE AS spike
FROM hours
WINDOW past AS (
    PARTITION BY configuration_name ORDER BY hour_start
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
