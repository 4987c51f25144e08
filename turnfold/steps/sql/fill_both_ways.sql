-- uses: filled_turns
SELECT row_id, intent_filled AS intent_name_filled, domain_filled AS knowledge_domain_filled FROM filled_turns
