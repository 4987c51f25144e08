-- uses: line_entries
SELECT
    file_name,
    count(*) AS lines,
    count(*) - count(row_id) AS malformed,
    count(row_id) - count(timestamp) AS bad_timestamp,
    count(timestamp) AS accepted,
    min(timestamp) AS first_entry,
    max(timestamp) AS last_entry
FROM log_lines
LEFT JOIN line_entries ON row_id = line_id
GROUP BY file_name
