-- Every entry once.
-- uses: delivered_entries
SELECT DISTINCT * FROM delivered_entries
