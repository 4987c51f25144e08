-- The times of the older logs as they were written.
SELECT timestamp AS raw_time FROM legacy_logs
