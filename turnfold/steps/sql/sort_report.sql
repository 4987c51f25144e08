-- uses: session_facts
SELECT row_number() OVER (ORDER BY started_at DESC, sessionid) AS position, started_at, sessionid FROM session_facts
