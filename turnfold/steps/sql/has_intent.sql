-- uses: fill_turn_intents
SELECT row_id, has_intent FROM fill_turn_intents
