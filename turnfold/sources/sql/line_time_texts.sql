-- The times of the JSON lines as they were written.
-- uses: line_nodes
SELECT value AS raw_time FROM line_nodes WHERE lower(place) = '$.timestamp'
