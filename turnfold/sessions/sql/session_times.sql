-- uses: session_facts
SELECT
    load_date, sessionid, canal, turns, started_at AS session_start, ended_at AS session_end, seconds, duracion,
    horafinal
FROM session_facts
