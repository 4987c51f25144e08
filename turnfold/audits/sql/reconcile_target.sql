-- uses: distinct_turns, target_rows
WITH logged AS (
    SELECT load_date, sessionid, count(*) AS size, arg_min(transcript, preference) AS transcript
    FROM distinct_turns
    GROUP BY ALL
), loaded AS (
    SELECT load_date, sessionid, list(respuesta) AS transcripts
    FROM target_rows
    WHERE load_date IS NOT NULL AND sessionid IS NOT NULL
    GROUP BY ALL
)
SELECT
    load_date,
    sessionid,
    coalesce(size, 0) AS turns,
    coalesce(len(transcripts), 0) AS copies,
    CASE
        WHEN transcripts IS NULL THEN 'missing'
        WHEN size IS NULL THEN 'orphan'
        WHEN list_contains(transcripts, transcript) THEN 'current'
        ELSE 'outdated'
    END AS status
FROM logged
FULL JOIN loaded USING (load_date, sessionid)
