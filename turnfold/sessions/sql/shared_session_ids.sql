-- uses: distinct_turns
SELECT
    load_date,
    sessionid,
    count(DISTINCT nullif(clavecliente, '')) AS customers,
    count(*) AS turns,
    count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS day_share
FROM distinct_turns
GROUP BY load_date, sessionid
QUALIFY customers >= 2
