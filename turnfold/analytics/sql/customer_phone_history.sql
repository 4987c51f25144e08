-- uses: distinct_entries
WITH typed AS (
    SELECT
        *,
        [
            regexp_replace(field, '\D', '', 'g')
            FOR field IN [telefono, numeroCelular, phoneNumber, tel1, telefono1_WA, telefonos, tels]
        ] AS numbers
    FROM distinct_entries
    WHERE clavecliente <> ''
), sightings AS (
    SELECT clavecliente, timestamp, arg_max(phone, row_id) AS phone
    FROM (SELECT *, right([digits FOR digits IN numbers IF length(digits) >= 10][1], 10) AS phone FROM typed)
    WHERE phone IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM sightings
    QUALIFY phone IS DISTINCT FROM lag(phone) OVER (PARTITION BY clavecliente ORDER BY timestamp)
)
SELECT
    clavecliente,
    row_number() OVER history::INT AS version,
    phone,
    timestamp AS valid_from,
    lead(timestamp) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY clavecliente ORDER BY timestamp)
