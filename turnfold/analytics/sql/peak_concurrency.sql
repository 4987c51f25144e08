-- uses: session_facts
SELECT load_date, canal, count(*) AS peak, peak_at
FROM (SELECT DISTINCT load_date, canal, started_at AS peak_at FROM session_facts)
JOIN session_facts USING (load_date, canal)
WHERE peak_at BETWEEN started_at AND ended_at
GROUP BY load_date, canal, peak_at
QUALIFY row_number() OVER (PARTITION BY load_date, canal ORDER BY peak DESC, peak_at) = 1
