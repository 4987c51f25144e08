-- uses: distinct_turns
SELECT
    transfer.row_id,
    transfer.sessionid,
    transfer.timestamp AS transferred_at,
    count(missed.row_id) AS fallbacks,
    last(missed.row_id ORDER BY missed.timestamp, missed.row_id) AS last_fallback_row_id,
    last(missed.inputTranscript ORDER BY missed.timestamp, missed.row_id) AS last_utterance
FROM (SELECT * FROM distinct_turns WHERE intent_name = 'asesorEnLinea') AS transfer
LEFT JOIN (SELECT * FROM distinct_turns WHERE intent_name = 'FallbackIntent') AS missed
    ON missed.sessionid = transfer.sessionid
    AND missed.timestamp BETWEEN transfer.timestamp - INTERVAL 10 MINUTE AND transfer.timestamp
GROUP BY ALL
