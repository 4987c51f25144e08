-- uses: target_rows
WITH totals AS (
    SELECT
        count(*) AS checked,
        count(*) - count(load_date) AS bad_timestamp,
        count(*) - count(sessionid) AS null_sessionid,
        count(sessionid) FILTER (canal IS DISTINCT FROM CASE
            WHEN contains(sessionid, 'whatsapp:') THEN 'whatsapp'
            WHEN contains(sessionid, 'us-east-1') THEN 'text'
            ELSE 'speech'
        END) AS wrong_canal,
        count(load_date) FILTER ((year = year(load_date)::VARCHAR AND month = month(load_date)::VARCHAR) IS NOT TRUE)
            AS wrong_period,
        count(*) FILTER (((transferenciaasesor = 'Si') IS TRUE) <> ((nombretransaccion = 'asesorEnLinea') IS TRUE))
            AS wrong_transfer,
        count(*) FILTER (((fallbackmessage = 'Yes') IS TRUE) <> ((motivoinicial = 'FallbackIntent') IS TRUE))
            AS wrong_fallback,
        count(load_date || sessionid) - count(DISTINCT load_date || sessionid) AS surplus_copy
    FROM target_rows
)
SELECT rule, checked, violations FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations)
