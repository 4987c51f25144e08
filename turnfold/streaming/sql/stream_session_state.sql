-- uses: distinct_turns
SELECT
    load_date,
    sessionid,
    count(*) AS turns,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    arg_max(nullif(intent_name, ''), seq) AS last_intent,
    arg_min(curp, seq) AS curp,
    count(slot_type) > 0 AS has_slot,
    count(*) FILTER (intent_name = 'asesorEnLinea') > 0 AS transferred
FROM distinct_turns
GROUP BY load_date, sessionid
