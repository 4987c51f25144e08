-- uses: distinct_turns
SELECT row_id, load_date, sessionid, timestamp, seq FROM distinct_turns
