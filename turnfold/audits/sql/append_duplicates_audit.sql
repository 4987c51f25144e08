-- uses: distinct_turns, load_requests
WITH sightings AS (
    SELECT
        call_id,
        row_number() OVER (PARTITION BY load_date, sessionid ORDER BY called_at, call_id) AS time_seen
    FROM load_requests
    JOIN distinct_turns USING (load_date)
    WHERE status = 200 AND received_at <= called_at
    GROUP BY call_id, called_at, load_date, sessionid
)
SELECT
    call_id,
    load_date,
    count(time_seen) AS sessions,
    count(*) FILTER (time_seen = 1) AS new_sessions,
    count(*) FILTER (time_seen > 1) AS duplicates
FROM load_requests
LEFT JOIN sightings USING (call_id)
WHERE status = 200
GROUP BY ALL
