-- uses: target_rows
SELECT
    (3 - grouping(month_start) - grouping(lineanegocio) - grouping(canal))::INT AS level,
    month_start,
    lineanegocio,
    canal,
    count(DISTINCT talk) AS sessions,
    count(DISTINCT talk) FILTER (transferenciaasesor = 'Si') AS transfers,
    count(DISTINCT talk) FILTER (fallbackmessage = 'Yes') AS fallbacks
FROM (SELECT *, date_trunc('month', load_date)::DATE AS month_start, load_date || sessionid AS talk FROM target_rows)
WHERE talk IS NOT NULL
GROUP BY ROLLUP (month_start, lineanegocio, canal)
HAVING count(*) > 0
