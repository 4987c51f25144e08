-- uses: legacy_entries
SELECT DISTINCT row_id, written.timestamp AS raw_time, parsed.timestamp, load_date
FROM (SELECT DISTINCT row_id, timestamp FROM legacy_logs) AS written
JOIN legacy_entries AS parsed USING (row_id)
