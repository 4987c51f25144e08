-- uses: distinct_entries
WITH revisions AS (
    SELECT
        configuration_name,
        revision_name,
        min(timestamp) AS first_seen,
        count(*) AS entries,
        count(*) FILTER (intent_name = 'FallbackIntent') / count(*) AS fallback_rate,
        count(*) FILTER (intent_name = 'asesorEnLinea') / count(*) AS transfer_rate
    FROM distinct_entries
    WHERE configuration_name IS NOT NULL AND revision_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lag(revision_name) OVER deployed AS previous_revision,
    fallback_rate - lag(fallback_rate) OVER deployed AS fallback_change,
    transfer_rate - lag(transfer_rate) OVER deployed AS transfer_change
FROM revisions
WINDOW deployed AS (PARTITION BY configuration_name ORDER BY first_seen, revision_name)
