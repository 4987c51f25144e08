-- uses: target_rows, session_facts
SELECT
    loaded.* EXCLUDE (load_date) REPLACE (
        coalesce(logged.duracion, loaded.duracion) AS duracion,
        coalesce(logged.duracion, loaded.tiempo_por_sesion) AS tiempo_por_sesion,
        coalesce(logged.horafinal, loaded.horafinal) AS horafinal
    ),
    logged.turns IS NOT NULL AS restored
FROM target_rows AS loaded
LEFT JOIN session_facts AS logged USING (load_date, sessionid)
