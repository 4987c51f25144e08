-- uses: distinct_entries
SELECT
    load_date,
    lower(field) AS field,
    count(*) FILTER (value IS NULL) AS null_entries,
    count(*) FILTER (value = '') AS empty_entries,
    count(*) FILTER (value <> '') AS filled_entries
FROM distinct_entries UNPIVOT INCLUDE NULLS (
    value FOR field IN (
        sessionid, configuration_name, intent_name, knowledge_domain, transactional_or_non_transactional, slot_type,
        conversation_log, inputTranscript, final_response
    )
)
GROUP BY ALL
