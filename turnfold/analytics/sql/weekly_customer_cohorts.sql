-- uses: delivered_entries
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT clavecliente) AS customers,
    customers / first_value(customers) OVER (PARTITION BY cohort_week ORDER BY week) AS share
FROM (
    SELECT
        clavecliente,
        date_trunc('week', load_date)::DATE AS week,
        min(week) OVER (PARTITION BY clavecliente) AS cohort_week
    FROM delivered_entries
    WHERE clavecliente <> ''
)
GROUP BY cohort_week, week
