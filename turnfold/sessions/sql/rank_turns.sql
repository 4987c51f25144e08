-- uses: distinct_turns
SELECT
    row_id, load_date, sessionid, seq, length(transcript)::INT AS transcript_length, preference,
    preference = 1 AS representative
FROM distinct_turns
