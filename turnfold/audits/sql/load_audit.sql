-- uses: delivered_entries
SELECT
    load_date,
    count(*) AS entries,
    count(*) - count(DISTINCT row_id) AS repeated,
    count(*) - count(sessionid) AS without_session,
    count(DISTINCT sessionid) AS sessions
FROM delivered_entries
GROUP BY load_date
