WITH tested(name, value, is_member) AS (
    SELECT 'fk_customer', customer_id, customer_id IN (SELECT customer_id FROM call_records)
    FROM call_feed
    UNION ALL
    SELECT 'fk_phone', phone_number, phone_number IN (SELECT phone_number FROM call_records)
    FROM call_feed
    UNION ALL
    SELECT 'fk_call_type', call_type, call_type IN (SELECT call_type FROM call_records)
    FROM call_feed
    UNION ALL
    SELECT 'fk_network_type', network_type, network_type IN (SELECT network_type FROM call_records)
    FROM call_feed
    UNION ALL
    SELECT 'fk_tower', tower, tower IN (SELECT ${folded_tower} FROM call_records)
    FROM (
        SELECT if(starts_with(tower_id, 'INVALID'), NULL, coalesce(tower_id, 'UNKNOWN')) AS tower
        FROM call_feed
    )
    UNION ALL
    SELECT 'fk_date', call_timestamp::DATE::VARCHAR, year(call_timestamp) = 2024 FROM call_feed
    UNION ALL
    SELECT 'fk_time', hour(call_timestamp)::VARCHAR, true FROM call_feed
)
SELECT constraint_name,
    count(name) AS checked_rows,
    count(name) - count(value) AS null_rows,
    count(value) FILTER (is_member IS NOT true) AS orphan_rows,
    count(DISTINCT value) FILTER (is_member IS NOT true) AS orphan_values
FROM unnest(
    ['fk_customer', 'fk_phone', 'fk_call_type', 'fk_network_type', 'fk_tower', 'fk_date', 'fk_time']
)
    AS names(constraint_name)
LEFT JOIN tested ON name = constraint_name
GROUP BY ALL
