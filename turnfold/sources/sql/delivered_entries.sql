-- Every log row as delivered, with its leaves as columns and its times in UTC.
SELECT
    row_id,
    make_timestamp(epoch_us(timestamp)) AS timestamp,
    make_timestamp(epoch_us(received_at)) AS received_at,
    resource.type AS resource_type,
    labels.*,
    jsonPayload.slot_type,
    intent.*,
    jsonPayload.gemini_final_response.final_response,
    attributes.sessionid,
    attributes.botname AS botName,
    attributes.inputmode AS inputMode,
    attributes.conversation_log,
    attributes.inputtranscript AS inputTranscript,
    attributes.* EXCLUDE (sessionid, botname, inputmode, conversation_log, inputtranscript),
    NULL::DOUBLE AS confidence,
    make_timestamp(epoch_us(timestamp))::DATE AS load_date
FROM (
    SELECT
        *,
        resource.labels AS labels,
        jsonPayload.intent_information AS intent,
        jsonPayload.session_attributes AS attributes
    FROM bot_logs
)
-- The offset keeps later filters out of the nested Parquet scan, where DuckDB cannot evaluate them.
OFFSET 0
