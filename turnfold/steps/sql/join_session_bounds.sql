-- uses: representative_turn, session_facts
SELECT load_date, sessionid, row_id, started_at, ended_at
FROM representative_turn
JOIN session_facts USING (load_date, sessionid)
