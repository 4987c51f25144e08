-- uses: fill_turn_intents
SELECT row_id, fallbackmessage FROM fill_turn_intents
