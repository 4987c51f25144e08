-- uses: load_requests
SELECT
    file_id,
    call_id,
    called_at,
    status,
    records,
    EXISTS (
        FROM load_requests AS later
        WHERE later.status = 200 AND later.load_date = own.load_date AND later.called_at > own.called_at
    ) AS superseded
FROM (SELECT file_id, call_id, count(*) FILTER (record_no <> 0) AS records FROM staged_records GROUP BY ALL)
LEFT JOIN load_requests AS own USING (call_id)
WHERE status IS DISTINCT FROM 200
