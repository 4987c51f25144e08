-- uses: target_rows
SELECT
    week_start,
    canal,
    row_number() OVER (PARTITION BY week_start, canal ORDER BY sessions DESC, motivoinicial)::INT AS position,
    motivoinicial,
    sessions,
    sessions / sum(sessions) OVER (PARTITION BY week_start, canal) AS share
FROM (
    SELECT
        date_trunc('week', load_date)::DATE AS week_start, canal, motivoinicial,
        count(DISTINCT (load_date, sessionid)) AS sessions
    FROM target_rows
    WHERE load_date IS NOT NULL AND sessionid IS NOT NULL AND motivoinicial <> ''
    GROUP BY ALL
)
QUALIFY position <= 5
