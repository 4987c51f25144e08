-- uses: typed_contacts
SELECT load_date, sessionid, correo, telefono FROM typed_contacts
