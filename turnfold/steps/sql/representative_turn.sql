-- uses: distinct_turns
SELECT load_date, sessionid, row_id, intent_name, transcript FROM distinct_turns WHERE preference = 1
