-- uses: distinct_entries
SELECT
    sucursal,
    date_trunc('week', load_date)::DATE AS week_start,
    count(*) AS appointments,
    sum(count(*)) OVER (PARTITION BY sucursal ORDER BY week_start)::BIGINT AS running_total
FROM (
    SELECT *
    FROM distinct_entries
    WHERE foliocita <> ''
    QUALIFY row_number() OVER (PARTITION BY foliocita ORDER BY timestamp, row_id) = 1
)
GROUP BY sucursal, week_start
