-- uses: distinct_entries
SELECT
    configuration_name,
    time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(15 * quarters) AS window_start,
    count(*) AS entries,
    count(*) FILTER (intent_name = 'FallbackIntent') AS fallbacks
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM distinct_entries)
WHERE configuration_name IS NOT NULL
GROUP BY ALL
HAVING fallbacks >= 3 AND fallbacks * 10 >= entries * 3
