-- One row per session with the figures that several queries share.
-- uses: distinct_turns
SELECT
    load_date,
    sessionid,
    canal,
    count(*) AS turns,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 1000000 AS seconds,
    printf('%02d:%02d:%02d', seconds // 3600, seconds // 60 % 60, seconds % 60) AS duracion,
    strftime(max(timestamp), '%H:%M:%S') AS horafinal,
    count(slot_type) AS slots,
    count(*) FILTER (intent_name = 'FallbackIntent') AS fallbacks,
    count(*) FILTER (intent_name = 'asesorEnLinea') AS transfers
FROM distinct_turns
GROUP BY load_date, sessionid, canal
