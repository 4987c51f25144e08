-- uses: delivered_entries, legacy_entries
SELECT DISTINCT
    source, row_id, timestamp, sessionid, configuration_name, intent_name, knowledge_domain, confidence, slot_type,
    inputTranscript, final_response, correoElectronico, phoneNumber, telefonos
FROM (
    SELECT 'bot_logs' AS source, * FROM delivered_entries
    UNION ALL BY NAME
    SELECT 'legacy_logs' AS source, * FROM legacy_entries
)
