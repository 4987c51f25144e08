-- uses: distinct_entries
SELECT
    clavecliente,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    last(curp ORDER BY timestamp, row_id) FILTER (curp <> '') AS curp,
    last(sucursal ORDER BY timestamp, row_id) FILTER (sucursal <> '') AS sucursal,
    last(estado ORDER BY timestamp, row_id) FILTER (estado <> '') AS estado
FROM distinct_entries
WHERE clavecliente <> ''
GROUP BY clavecliente
