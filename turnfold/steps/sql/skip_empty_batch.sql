-- uses: delivered_entries
WITH sizes AS (
    SELECT
        count(timestamp) FILTER (sessionid IS NOT NULL) AS turns,
        count(timestamp) FILTER (sessionid IS NULL) AS no_session,
        count(*) - count(timestamp) AS no_time
    FROM delivered_entries
)
SELECT batch, entries > 0 AS staged, entries FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME batch VALUE entries)
