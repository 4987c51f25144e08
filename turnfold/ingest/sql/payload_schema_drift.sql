-- uses: flatten_payload_leaves
SELECT
    path,
    kind,
    count(DISTINCT line_id) AS lines,
    min(file_name) AS first_file,
    max(file_name) AS last_file,
    count(*) OVER (PARTITION BY lower(path)) AS variants
FROM flatten_payload_leaves
JOIN log_lines USING (line_id)
GROUP BY path, kind
