-- uses: distinct_entries
SELECT
    load_date,
    count(*) AS entries,
    count(*) FILTER (received_at < timestamp) AS early,
    count(*) FILTER (received_at > timestamp + INTERVAL 1 MINUTE) AS over_minute,
    count(*) FILTER (received_at > timestamp + INTERVAL 1 HOUR) AS over_hour,
    count(*) FILTER (received_at > timestamp + INTERVAL 24 HOUR) AS over_day,
    count(*) FILTER (received_at::DATE > load_date) AS after_midnight,
    max(epoch_us(received_at) - epoch_us(timestamp)) AS max_delay_us
FROM distinct_entries
GROUP BY load_date
