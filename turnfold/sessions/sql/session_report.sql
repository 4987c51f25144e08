-- uses: filled_turns, session_facts, session_contacts
SELECT
    started_at AS timestamp,
    sessionid,
    configuration_name AS lineanegocio,
    intent_filled AS motivoinicial,
    transcript AS respuesta,
    if(slots > 0, 'transactional', transactional_or_non_transactional) AS transacciondurantellamada,
    intent_name AS nombretransaccion,
    'No' AS concluyeenvoice,
    if(intent_name = 'asesorEnLinea', 'Si', '') AS transferenciaasesor,
    NULL::VARCHAR AS datollave,
    turn.canal,
    NULL::VARCHAR AS tramiteseleccionado,
    NULL::VARCHAR AS tramiteaccion,
    domain_filled AS intentprevio,
    NULL::VARCHAR AS isfallback,
    if(intent_filled = 'FallbackIntent', 'Yes', NULL) AS fallbackmessage,
    NULL::VARCHAR AS isderivacion,
    duracion,
    duracion AS tiempo_por_sesion,
    horafinal,
    '0' AS __index_level_0__,
    NULL::VARCHAR AS prestamoend,
    NULL::VARCHAR AS flujoterminado,
    contact.curp,
    contact.correo,
    contact.telefono,
    year(started_at)::INT AS year,
    month(started_at)::INT AS month
FROM filled_turns AS turn
JOIN session_facts USING (load_date, sessionid)
JOIN session_contacts AS contact USING (load_date, sessionid)
WHERE preference = 1
