-- uses: delivered_entries
WITH RECURSIVE customers AS (
    SELECT * FROM delivered_entries WHERE clavecliente <> ''
), given AS (
    SELECT clavecliente, right(regexp_replace(phone, '\D', '', 'g'), 10) AS contact
    FROM customers, unnest([telefono, numeroCelular, phoneNumber, tel1, telefono1_WA, telefonos, tels]) AS typed(phone)
    WHERE length(contact) = 10
    UNION
    SELECT clavecliente, trim(lower(address), ' ')
    FROM customers, unnest([correo, correoElectronico, correo_WA, email]) AS typed(address)
    WHERE contains(address, '@')
), personal AS (
    SELECT * FROM given QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), reachable(clavecliente, member) AS (
    SELECT DISTINCT clavecliente, clavecliente FROM customers
    UNION
    SELECT reachable.clavecliente, other.clavecliente
    FROM reachable
    JOIN personal AS own ON own.clavecliente = member
    JOIN personal AS other USING (contact)
)
SELECT clavecliente, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY clavecliente
