-- uses: legacy_entries
SELECT * EXCLUDE (timestamp, received_at, confidence, load_date) FROM legacy_entries
