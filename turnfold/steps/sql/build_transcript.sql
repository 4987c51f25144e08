-- uses: delivered_turns
SELECT row_id, transcript FROM delivered_turns
