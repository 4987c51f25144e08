-- uses: distinct_turns, session_facts
SELECT
    row_id,
    load_date,
    sessionid,
    slots > 0 AS session_has_slot,
    if(slots > 0, 'transactional', transactional_or_non_transactional) AS transacciondurantellamada
FROM distinct_turns
JOIN session_facts USING (load_date, sessionid)
