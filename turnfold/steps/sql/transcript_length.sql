-- uses: delivered_turns
SELECT row_id, length(transcript)::INT AS transcript_length FROM delivered_turns
