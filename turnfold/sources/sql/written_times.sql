-- The UTC time that each well-formed text in time_texts (raw_time) stands for.
WITH parts AS (
    SELECT DISTINCT
        raw_time,
        unnest(regexp_extract(
            raw_time,
            '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d{1,9})?(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
        ))
    FROM time_texts
)
SELECT
    raw_time,
    try_cast(day || ' ' || clock || left(fraction, 7) AS TIMESTAMP) - to_minutes(if(sign = '-', -shift, shift))
        AS timestamp
FROM (SELECT *, coalesce(try_cast(hours AS INT) * 60 + try_cast(minutes AS INT), 0) AS shift FROM parts)
WHERE day <> '' AND shift <= 18 * 60
