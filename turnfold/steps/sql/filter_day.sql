-- uses: delivered_entries
SELECT * FROM delivered_entries WHERE load_date = DATE '2024-01-15'
