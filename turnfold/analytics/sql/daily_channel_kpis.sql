-- uses: session_facts
SELECT
    load_date,
    canal,
    count(*) AS sessions,
    sum(turns)::BIGINT AS turns,
    count(*) FILTER (slots > 0) AS transactional,
    count(*) FILTER (fallbacks > 0) AS with_fallback,
    count(*) FILTER (transfers > 0) AS transferred,
    (sessions - transferred) / sessions AS containment,
    avg(seconds) AS mean_seconds
FROM session_facts
GROUP BY load_date, canal
