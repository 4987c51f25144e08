-- uses: delivered_entries
SELECT * FROM delivered_entries
