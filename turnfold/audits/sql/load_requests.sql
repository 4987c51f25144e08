-- The load requests in UTC, each with its day.
SELECT call_id, utc AS called_at, status, utc::DATE AS load_date
FROM (SELECT *, make_timestamp(epoch_us(called_at)) AS utc FROM load_calls)
