-- uses: session_facts
SELECT load_date, sessionid, horafinal FROM session_facts
