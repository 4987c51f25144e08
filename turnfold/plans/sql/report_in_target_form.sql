-- The report as the target stores it, with each session's day.
-- uses: session_report
SELECT
    * EXCLUDE (curp, correo, telefono) REPLACE (
        strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') AS timestamp,
        '' AS duracion,
        '' AS tiempo_por_sesion,
        '' AS horafinal,
        '1' AS __index_level_0__,
        year::VARCHAR AS year,
        month::VARCHAR AS month
    ),
    timestamp::DATE AS load_date
FROM session_report
