-- A key is the value's dense rank in the whole table, so no dimension needs joining.
SELECT call_id,
    dense_rank() OVER (ORDER BY customer_id) AS customer_sk,
    if(starts_with(tower_id, 'INVALID'), NULL, dense_rank() OVER (ORDER BY ${folded_tower}))
        AS tower_sk,
    if(network_type IS NULL, NULL, dense_rank() OVER (ORDER BY network_type))
        AS network_type_sk,
    if(phone_number IS NULL, NULL, dense_rank() OVER (ORDER BY phone_number)) AS phone_sk,
    if(call_type IS NULL, NULL, dense_rank() OVER (ORDER BY call_type)) AS call_type_sk,
    strftime(call_timestamp, '%Y%m%d')::INTEGER AS date_sk,
    hour(call_timestamp)::INTEGER AS time_sk,
    call_duration_seconds, revenue_naira, data_usage_mb, signal_strength_dbm,
    call_timestamp, call_success, roaming
FROM (${records_with_doubles})
QUALIFY customer_id IS NOT NULL
