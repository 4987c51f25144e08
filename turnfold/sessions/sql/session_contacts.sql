-- uses: typed_contacts
SELECT * EXCLUDE (from_id) REPLACE (
    if(from_id, replace(sessionid, 'whatsapp:', ''), telefono) AS telefono,
    if(from_id, 'sessionid', telefono_source) AS telefono_source
)
FROM (SELECT *, coalesce(telefono, '') = '' AND starts_with(sessionid, 'whatsapp:') AS from_id FROM typed_contacts)
