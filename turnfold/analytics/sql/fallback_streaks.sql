-- uses: distinct_turns
WITH streaks AS (
    SELECT
        arg_min(row_id, seq) AS first_row_id, load_date, sessionid, count(*) AS turns,
        min(timestamp) AS started_at, max(timestamp) AS ended_at, max(seq) + 1 AS seq
    FROM (
        SELECT *, seq - row_number() OVER (PARTITION BY load_date, sessionid ORDER BY seq) AS streak
        FROM distinct_turns
        WHERE intent_name = 'FallbackIntent'
    )
    GROUP BY load_date, sessionid, streak
    HAVING count(*) >= 2
)
SELECT
    streaks.* EXCLUDE (seq),
    CASE WHEN row_id IS NULL THEN 'ended' WHEN intent_name = 'asesorEnLinea' THEN 'transfer' ELSE 'continued' END
        AS outcome
FROM streaks
LEFT JOIN distinct_turns USING (load_date, sessionid, seq)
