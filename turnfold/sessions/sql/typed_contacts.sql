-- Each session's contacts from the most trusted fields that have one.
-- uses: session_facts, first_contacts
SELECT
    load_date,
    sessionid,
    max(value) FILTER (field = 'curp') AS curp,
    arg_min(value, email_rank) AS correo,
    arg_min(field, email_rank) AS correo_source,
    arg_min(value, phone_rank) AS telefono,
    arg_min(field, phone_rank) AS telefono_source
FROM session_facts
LEFT JOIN first_contacts USING (load_date, sessionid)
GROUP BY ALL
