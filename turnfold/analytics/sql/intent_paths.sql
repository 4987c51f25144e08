-- Each session's intents in order, equal neighbours merged.
-- uses: distinct_turns
SELECT load_date, sessionid, list(intent_name ORDER BY seq) AS intents
FROM (
    SELECT *
    FROM distinct_turns
    WHERE intent_name <> ''
    QUALIFY intent_name IS DISTINCT FROM lag(intent_name) OVER (PARTITION BY load_date, sessionid ORDER BY seq)
)
GROUP BY ALL
