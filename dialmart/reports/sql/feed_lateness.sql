WITH deliveries AS (
    SELECT *, (epoch_us(received_at) - epoch_us(call_timestamp)) / 1e6 AS delay,
        (customer_id, phone_number, tower_id, call_type, call_duration_seconds, data_usage_mb,
         signal_strength_dbm, call_timestamp, call_success, revenue_naira, network_type, roaming
        ) AS record
    FROM call_feed
)
SELECT received_at::DATE AS received_date, count(*) AS deliveries,
    count(*) FILTER (is_repeat AND unchanged) AS resends,
    count(*) FILTER (is_repeat AND NOT unchanged) AS corrections,
    count(*) FILTER (delay > 86400) AS late_deliveries,
    median(delay) AS median_delay,
    max(delay) AS max_delay
FROM (
    SELECT *, call_id IS NOT NULL AND row_number() OVER arrival > 1 AS is_repeat,
        record IS NOT DISTINCT FROM lag(record) OVER arrival AS unchanged
    FROM deliveries
    WINDOW arrival AS (PARTITION BY call_id ORDER BY received_at, delivery_id)
)
GROUP BY ALL
