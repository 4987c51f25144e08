-- uses: filled_turns
SELECT
    row_id,
    load_date,
    sessionid,
    intent_name AS intent_raw,
    intent_forward,
    intent_filled,
    domain_filled,
    (intent_filled IS NOT NULL)::INT AS has_intent,
    if(intent_name = 'asesorEnLinea', 'Si', '') AS transferenciaasesor,
    if(intent_filled = 'FallbackIntent', 'Yes', NULL) AS fallbackmessage
FROM filled_turns
