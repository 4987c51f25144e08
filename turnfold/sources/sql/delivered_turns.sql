-- The delivered entries that belong to a session, with channel and transcript.
-- uses: delivered_entries
SELECT
    *,
    CASE
        WHEN contains(sessionid, 'whatsapp:') THEN 'whatsapp'
        WHEN contains(sessionid, 'us-east-1') THEN 'text'
        ELSE 'speech'
    END AS canal,
    concat(conversation_log, ', user_say: ', inputTranscript, ', bot_say: ', final_response) AS transcript
FROM delivered_entries
WHERE sessionid IS NOT NULL
