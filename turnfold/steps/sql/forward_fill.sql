-- uses: filled_turns
SELECT row_id, intent_forward AS intent_name_forward, domain_forward AS knowledge_domain_forward FROM filled_turns
