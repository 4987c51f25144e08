-- uses: intent_paths
SELECT
    row_number() OVER (ORDER BY sessions DESC, path)::INT AS position,
    path,
    sessions,
    sessions / sum(sessions) OVER () AS share
FROM (SELECT array_to_string(intents, ' > ') AS path, count(*) AS sessions FROM intent_paths GROUP BY ALL)
QUALIFY position <= 50
