-- uses: distinct_turns
WITH lead_ups AS (
    SELECT
        arg_max(intent_name, seq) FILTER (seq < transfer_seq AND intent_name NOT IN ('', 'FallbackIntent')) AS topic,
        bool_or(intent_name = 'FallbackIntent') AS had_fallback,
        epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS micros
    FROM (
        SELECT load_date, sessionid, min(seq) AS transfer_seq
        FROM distinct_turns
        WHERE intent_name = 'asesorEnLinea'
        GROUP BY ALL
    )
    JOIN distinct_turns USING (load_date, sessionid)
    WHERE seq <= transfer_seq
    GROUP BY load_date, sessionid
)
SELECT topic, count(*) AS sessions, count(*) FILTER (had_fallback) AS after_fallback, avg(micros) / 1e6 AS mean_seconds
FROM lead_ups
GROUP BY topic
