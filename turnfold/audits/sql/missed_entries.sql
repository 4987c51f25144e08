-- uses: distinct_turns, load_requests
WITH successes AS (
    SELECT load_date, max(called_at) AS last_success FROM load_requests WHERE status = 200 GROUP BY load_date
), sessions AS (
    SELECT
        load_date, last_success, sessionid, count(*) AS size,
        count(*) FILTER (last_success IS NULL OR received_at > last_success) AS missed
    FROM distinct_turns
    LEFT JOIN successes USING (load_date)
    GROUP BY ALL
)
SELECT
    load_date,
    last_success,
    sum(size)::BIGINT AS turns,
    sum(missed)::BIGINT AS missed_turns,
    count(*) FILTER (missed = size) AS lost_sessions,
    count(*) FILTER (missed BETWEEN 1 AND size - 1) AS incomplete_sessions
FROM sessions
GROUP BY ALL
