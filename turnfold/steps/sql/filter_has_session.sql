-- uses: delivered_entries
SELECT * FROM delivered_entries WHERE sessionid IS NOT NULL
