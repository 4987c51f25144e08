-- Each session's earliest value of each contact field that it has, with the field's kind and priority.
-- uses: distinct_turns
SELECT
    load_date,
    sessionid,
    field,
    arg_min(value, seq) AS value,
    list_position(['correo', 'correoElectronico', 'correo_WA', 'email'], field) AS email_rank,
    list_position(['telefono', 'numeroCelular', 'phoneNumber', 'tel1', 'telefono1_WA', 'telefonos', 'tels'], field)
        AS phone_rank
FROM distinct_turns UNPIVOT (
    value FOR field IN (
        curp, correo, correoElectronico, correo_WA, email,
        telefono, numeroCelular, phoneNumber, tel1, telefono1_WA, telefonos, tels
    )
)
GROUP BY load_date, sessionid, field
