-- uses: session_facts
SELECT load_date, sessionid, year(started_at)::INT AS year, month(started_at)::INT AS month FROM session_facts
