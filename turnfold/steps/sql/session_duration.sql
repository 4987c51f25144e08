-- uses: session_facts
SELECT load_date, sessionid, seconds FROM session_facts
