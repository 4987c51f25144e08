-- uses: representative_turn, session_contacts
SELECT load_date, sessionid, row_id, curp, correo, telefono
FROM representative_turn
JOIN session_contacts USING (load_date, sessionid)
