-- uses: delivered_turns
SELECT row_id, if(intent_name = 'asesorEnLinea', 'Si', '') AS transferenciaasesor FROM delivered_turns
