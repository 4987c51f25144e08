-- uses: session_report
SELECT
    timestamp::DATE AS load_date,
    canal,
    count(*) AS sessions,
    count(*) FILTER (has_curp) AS curp_exposed,
    count(*) FILTER (has_correo) AS correo_exposed,
    count(*) FILTER (has_telefono) AS telefono_exposed,
    count(*) FILTER (has_curp OR has_correo OR has_telefono) AS any_exposed
FROM (
    SELECT
        *,
        curp <> '' AND contains(respuesta, curp) AS has_curp,
        correo <> '' AND contains(respuesta, correo) AS has_correo,
        telefono <> '' AND contains(respuesta, telefono) AS has_telefono
    FROM session_report
)
GROUP BY ALL
