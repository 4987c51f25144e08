-- uses: report_in_target_form
SELECT
    day::DATE AS load_date,
    if(count(sessionid) > 0, 'loaded', 'empty') AS status,
    count(sessionid) AS sessions,
    coalesce(sum(length(respuesta)), 0)::BIGINT AS transcript_chars
FROM generate_series(TIMESTAMP '2023-12-30', TIMESTAMP '2024-02-06', INTERVAL 1 DAY) AS calendar(day)
LEFT JOIN report_in_target_form AS report ON report.load_date = day::DATE
GROUP BY day
