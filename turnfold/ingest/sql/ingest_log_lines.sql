-- uses: line_entries
WITH judged AS (
    SELECT
        line_id,
        CASE
            WHEN row_id IS NULL THEN 'malformed'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            WHEN NOT has_payload THEN 'no_payload'
            WHEN sessionid IS NULL THEN 'no_session'
            WHEN line_id > min(line_id) OVER (PARTITION BY json_text) THEN 'repeat'
            ELSE 'ok'
        END AS status
    FROM log_lines
    LEFT JOIN line_entries ON row_id = line_id
)
SELECT line_id, status, timestamp, sessionid, intent_name, phoneNumber, telefonos
FROM judged
LEFT JOIN line_entries ON row_id = if(status = 'ok', line_id, NULL)
