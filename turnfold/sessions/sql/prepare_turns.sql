-- uses: delivered_turns
SELECT row_id, load_date, sessionid, canal, transcript, length(transcript)::INT AS transcript_length
FROM delivered_turns
