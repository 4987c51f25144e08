-- uses: delivered_turns
SELECT row_id, sessionid, canal FROM delivered_turns
