-- uses: session_report
SELECT
    timestamp::DATE AS load_date, sessionid, concluyeenvoice, datollave, tramiteseleccionado, tramiteaccion,
    isfallback, isderivacion, __index_level_0__, prestamoend, flujoterminado
FROM session_report
