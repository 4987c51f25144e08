-- The older logs under the columns of delivered_entries.
-- uses: written_times
-- with: time_texts = legacy_time_texts
SELECT
    row_id,
    written_times.timestamp,
    NULL::TIMESTAMP AS received_at,
    resource.type AS resource_type,
    labels.configuration_name,
    labels.project_id,
    labels.location,
    absent AS service_name,
    absent AS revision_name,
    absent AS slot_type,
    intent.intent_name,
    absent AS knowledge_domain,
    intent.origin_channel,
    intent.transactional_or_non_transactional,
    absent AS final_response,
    attributes.sessionid,
    absent AS botName,
    attributes.inputmode AS inputMode,
    attributes.conversation_log,
    attributes.inputtranscript AS inputTranscript,
    absent AS clavecliente,
    absent AS sucursal,
    absent AS estado,
    absent AS foliocita,
    attributes.curp,
    absent AS correo,
    attributes.correoelectronico AS correoElectronico,
    attributes.correo_wa AS correo_WA,
    attributes.email,
    absent AS telefono,
    attributes.numerocelular AS numeroCelular,
    attributes.phonenumber AS phoneNumber,
    absent AS tel1,
    attributes.telefono1_wa AS telefono1_WA,
    to_json(attributes.telefonos)::VARCHAR AS telefonos,
    absent AS tels,
    intent.confidence,
    written_times.timestamp::DATE AS load_date
FROM (
    SELECT
        row_id,
        timestamp AS raw_time,
        resource,
        resource.labels AS labels,
        jsonPayload.intent_information AS intent,
        jsonPayload.session_attributes AS attributes,
        NULL::VARCHAR AS absent
    FROM legacy_logs
    OFFSET 0
)
LEFT JOIN written_times USING (raw_time)
