-- uses: typed_contacts
SELECT load_date, sessionid, curp FROM typed_contacts
