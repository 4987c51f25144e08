-- uses: distinct_turns
SELECT
    load_date, sessionid, transfers, first_transfer_at, row_id AS representative_row_id,
    intent_name AS nombretransaccion
FROM (
    SELECT load_date, sessionid, count(*) AS transfers, min(timestamp) AS first_transfer_at
    FROM distinct_turns
    WHERE intent_name = 'asesorEnLinea'
    GROUP BY ALL
)
JOIN distinct_turns USING (load_date, sessionid)
WHERE preference = 1 AND intent_name IS DISTINCT FROM 'asesorEnLinea'
