-- Every turn once, numbered in its session by time (seq) and by how well it represents it (preference).
-- uses: delivered_turns
SELECT
    *,
    row_number() OVER (talk ORDER BY timestamp, row_id) AS seq,
    row_number() OVER (talk ORDER BY length(transcript) DESC, timestamp DESC, row_id) AS preference
FROM (SELECT DISTINCT * FROM delivered_turns WHERE timestamp IS NOT NULL)
WINDOW talk AS (PARTITION BY load_date, sessionid)
