-- uses: session_facts
SELECT
    row_number() OVER (ORDER BY started_at DESC, sessionid)::INT AS position,
    started_at AS timestamp, sessionid, canal, turns
FROM session_facts
QUALIFY position <= 100
