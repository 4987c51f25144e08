-- uses: typed_contacts, session_contacts
SELECT load_date, sessionid, typed_contacts.telefono AS typed, session_contacts.telefono
FROM typed_contacts
JOIN session_contacts USING (load_date, sessionid)
