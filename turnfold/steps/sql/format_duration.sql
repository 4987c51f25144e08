-- uses: session_facts
SELECT load_date, sessionid, duracion FROM session_facts
