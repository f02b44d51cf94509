WITH keys(name, key) AS (
    SELECT 'tower_sk', tower_sk::VARCHAR FROM known_towers
    UNION ALL SELECT 'tower_id', tower_id FROM known_towers
    UNION ALL SELECT 'customer_sk', customer_sk::VARCHAR FROM customer_history
    UNION ALL SELECT 'current_customer', customer_id FROM customer_history WHERE is_current
    UNION ALL SELECT 'customer_version', effective_date || ' ' || customer_id FROM customer_history
)
SELECT check_name,
    count(name) AS checked_rows,
    count(name) - count(key) AS null_keys,
    count(DISTINCT key) FILTER (uses > 1) AS repeated_keys,
    count(key) - count(DISTINCT key) AS surplus_rows,
    repeated_keys = 0 AND (null_keys = 0 OR NOT ends_with(check_name, '_sk')) AS passed
FROM unnest(['tower_sk', 'tower_id', 'customer_sk', 'current_customer', 'customer_version'])
    AS checks(check_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY name, key) AS uses FROM keys) ON name = check_name
GROUP BY check_name
