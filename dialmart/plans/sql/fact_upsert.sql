WITH latest AS (${latest_deliveries}), stored AS (${fact_call_details}),
keys AS (
    SELECT dimension, member,
        row_number() OVER (PARTITION BY dimension ORDER BY min(is_new), member) AS sk
    FROM (
        (WITH records AS (FROM call_records) SELECT *, false AS is_new FROM (${dimension_members}))
        UNION ALL
        (WITH records AS (FROM latest) SELECT *, true FROM (${dimension_members}))
    )
    GROUP BY dimension, member
),
added AS (
    SELECT (SELECT min(call_sk) FROM stored WHERE stored.call_id = latest.call_id) AS old_sk,
        call_id,
        (SELECT sk FROM keys WHERE dimension = 'customer_id' AND member = customer_id),
        (SELECT sk FROM keys WHERE dimension = 'tower_id' AND member = ifnull(tower_id, 'UNKNOWN')),
        (SELECT sk FROM keys WHERE dimension = 'network_type' AND member = network_type),
        (SELECT sk FROM keys WHERE dimension = 'phone_number' AND member = phone_number),
        (SELECT sk FROM keys WHERE dimension = 'call_type' AND member = call_type),
        strftime(call_timestamp, '%Y%m%d')::INTEGER,
        hour(call_timestamp)::INTEGER,
        call_duration_seconds::DOUBLE, revenue_naira::DOUBLE, data_usage_mb::DOUBLE,
        signal_strength_dbm::DOUBLE, call_timestamp, call_success, roaming
    FROM latest
    WHERE customer_id IS NOT NULL AND year(call_timestamp) = 2024
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN latest USING (call_id)
UNION ALL
SELECT *, 'updated' FROM added WHERE old_sk IS NOT NULL
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY call_timestamp, call_id),
    * EXCLUDE (old_sk), 'inserted'
FROM added
WHERE old_sk IS NULL
