-- uses: delivered_turns
SELECT row_id, nullif(intent_name, '') AS intent_name, nullif(knowledge_domain, '') AS knowledge_domain
FROM delivered_turns
