-- uses: session_facts
SELECT load_date, sessionid, started_at, ended_at FROM session_facts
