-- uses: delivered_entries
SELECT * EXCLUDE (confidence, load_date) FROM delivered_entries
