-- uses: session_facts
SELECT load_date, sessionid FROM session_facts WHERE slots > 0
