SELECT call_id, customer_sk, tower_sk,
    strftime(call_timestamp, '%Y%m%d')::INTEGER AS date_sk,
    hour(call_timestamp)::INTEGER AS time_sk,
    call_timestamp,
    revenue_naira::DOUBLE AS revenue_naira
FROM (SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM call_feed) AS calls
LEFT JOIN (${live_customer_versions}) USING (customer_id)
LEFT JOIN known_towers ON known_towers.tower_id = coalesce(calls.tower_id, 'UNKNOWN')
WHERE customer_id IS NOT NULL AND year(call_timestamp) = 2024
