-- uses: delivered_entries
SELECT row_id, timestamp FROM delivered_entries
