-- The lines that are a JSON object, under those columns of delivered_entries that the report reads.
-- uses: line_nodes, written_times
-- with: time_texts = line_time_texts
WITH members AS (
    SELECT
        line_id AS row_id,
        bool_or(lower(place) = '$.jsonpayload' AND type = 'OBJECT') AS has_payload,
        map(list(replace(lower(place), '$.jsonpayload.session_attributes.', '')), list(value)) AS member
    FROM line_nodes
    GROUP BY line_id
)
SELECT
    row_id,
    timestamp,
    timestamp::DATE AS load_date,
    has_payload,
    member['$.resource.labels.configuration_name'] AS configuration_name,
    member['$.jsonpayload.slot_type'] AS slot_type,
    member['$.jsonpayload.intent_information.intent_name'] AS intent_name,
    member['$.jsonpayload.intent_information.knowledge_domain'] AS knowledge_domain,
    member['$.jsonpayload.intent_information.transactional_or_non_transactional'] AS transactional_or_non_transactional,
    member['$.jsonpayload.gemini_final_response.final_response'] AS final_response,
    member['sessionid'] AS sessionid,
    member['conversation_log'] AS conversation_log,
    member['inputtranscript'] AS inputTranscript,
    member['curp'] AS curp,
    member['correo'] AS correo,
    member['correoelectronico'] AS correoElectronico,
    member['correo_wa'] AS correo_WA,
    member['email'] AS email,
    member['telefono'] AS telefono,
    member['numerocelular'] AS numeroCelular,
    member['phonenumber'] AS phoneNumber,
    member['tel1'] AS tel1,
    member['telefono1_wa'] AS telefono1_WA,
    member['telefonos'] AS telefonos,
    member['tels'] AS tels
FROM members
LEFT JOIN written_times ON raw_time = member['$.timestamp']
