-- uses: first_contacts
WITH shapes(field, shape) AS (
    SELECT 'curp', '[A-Z0-9]{18}'
    UNION ALL
    SELECT unnest(['correo', 'correoElectronico', 'correo_WA', 'email']), '[^@[:space:]]+@[^@[:space:]]+'
    UNION ALL
    SELECT
        unnest(['telefono', 'numeroCelular', 'phoneNumber', 'tel1', 'telefono1_WA', 'telefonos', 'tels']),
        '\D*(\d\D*){10,13}'
)
SELECT
    field,
    count(value) AS sessions,
    count(*) FILTER (value = '') AS empty_values,
    count(*) FILTER (regexp_full_match(value, shape)) AS valid_values,
    sessions - empty_values - valid_values AS invalid_values
FROM shapes
LEFT JOIN first_contacts USING (field)
GROUP BY field
