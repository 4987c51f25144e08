-- uses: target_rows
SELECT DISTINCT ON (load_date, sessionid) *
FROM target_rows
WHERE load_date IS NOT NULL AND sessionid IS NOT NULL
ORDER BY length(respuesta) DESC NULLS LAST, COLUMNS(*) NULLS FIRST
