-- uses: distinct_turns
SELECT
    prompt.slot_type,
    count(*) AS prompts,
    count(DISTINCT (load_date, sessionid)) AS sessions,
    count(*) FILTER (reply.slot_type = prompt.slot_type) AS asked_again,
    count(*) FILTER (reply.intent_name = 'asesorEnLinea') AS transferred,
    count(*) - count(reply.row_id) AS abandoned,
    abandoned / sessions AS abandon_rate
FROM distinct_turns AS prompt
LEFT JOIN (SELECT * REPLACE (seq - 1 AS seq) FROM distinct_turns) AS reply USING (load_date, sessionid, seq)
WHERE prompt.slot_type <> ''
GROUP BY prompt.slot_type
