-- uses: distinct_turns
SELECT
    *,
    lead(started_at) OVER visits AS next_started_at,
    lead(canal) OVER visits AS next_canal,
    (next_started_at <= started_at + INTERVAL 24 HOUR) IS TRUE AS came_back
FROM (
    SELECT load_date, sessionid, max(clavecliente) AS clavecliente, canal, min(timestamp) AS started_at
    FROM distinct_turns
    GROUP BY ALL
    HAVING count(DISTINCT nullif(clavecliente, '')) = 1
)
WINDOW visits AS (PARTITION BY clavecliente ORDER BY started_at, sessionid)
