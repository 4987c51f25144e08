-- uses: distinct_entries
SELECT row_id, load_date, timestamp, sessionid, configuration_name, intent_name, inputTranscript FROM distinct_entries
