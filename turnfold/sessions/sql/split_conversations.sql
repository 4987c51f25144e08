-- uses: distinct_turns
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER talk + INTERVAL 30 MINUTE AS begins
    FROM distinct_turns
    WINDOW talk AS (PARTITION BY sessionid ORDER BY timestamp, row_id)
), conversations AS (
    SELECT
        sessionid,
        min(timestamp) AS started_at,
        max(timestamp) AS ended_at,
        count(*) AS turns,
        count(DISTINCT load_date)::INT AS days,
        (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sessionid ORDER BY timestamp) AS number FROM marked)
    GROUP BY sessionid, number
)
SELECT * EXCLUDE (seconds), printf('%02d:%02d:%02d', seconds // 3600, seconds // 60 % 60, seconds % 60) AS duracion
FROM conversations
