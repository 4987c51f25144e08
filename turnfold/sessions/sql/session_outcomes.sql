-- uses: distinct_turns
SELECT
    load_date,
    sessionid,
    canal,
    count(*) AS turns,
    count(*) FILTER (intent_name = 'FallbackIntent') AS fallbacks,
    arg_min(intent_name, seq) FILTER (intent_name NOT IN ('', 'FallbackIntent')) AS first_intent,
    arg_max(intent_name, seq) FILTER (intent_name NOT IN ('', 'FallbackIntent')) AS last_intent,
    CASE
        WHEN bool_or(intent_name = 'asesorEnLinea') THEN 'transferred'
        WHEN last(intent_name ORDER BY seq) = 'FallbackIntent' THEN 'not_understood'
        WHEN last(slot_type ORDER BY seq) <> '' THEN 'abandoned'
        ELSE 'answered'
    END AS outcome
FROM distinct_turns
GROUP BY load_date, sessionid, canal
