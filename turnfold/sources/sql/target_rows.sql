-- The loaded rows with the day that their timestamp starts with, if it is a real one.
SELECT *, try_cast(regexp_extract(timestamp, '^\d{4}-\d\d-\d\d') AS DATE) AS load_date FROM loaded_sessions
