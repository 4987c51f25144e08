-- uses: target_rows
SELECT * EXCLUDE (load_date) REPLACE (
    if(repaired, NULL, prestamoend) AS prestamoend,
    if(repaired, NULL, flujoterminado) AS flujoterminado,
    if(repaired, year(load_date)::VARCHAR, year) AS year,
    if(repaired, month(load_date)::VARCHAR, month) AS month
)
FROM (
    SELECT *, (load_date IS NOT NULL AND prestamoend = '0' AND coalesce(year, '') = '') IS TRUE AS repaired
    FROM target_rows
)
