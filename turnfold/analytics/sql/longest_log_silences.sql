-- uses: delivered_entries
WITH silences AS (
    SELECT
        configuration_name,
        lag(timestamp) OVER (PARTITION BY configuration_name ORDER BY timestamp) AS silent_from,
        timestamp AS silent_until,
        epoch_us(silent_until) - epoch_us(silent_from) AS length_us
    FROM (SELECT DISTINCT configuration_name, timestamp FROM delivered_entries WHERE configuration_name IS NOT NULL)
)
SELECT
    configuration_name,
    row_number() OVER (PARTITION BY configuration_name ORDER BY length_us DESC, silent_from)::INT AS position,
    silent_from, silent_until, length_us
FROM silences
WHERE silent_from IS NOT NULL
QUALIFY position <= 10
