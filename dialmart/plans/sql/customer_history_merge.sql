WITH live AS (${live_customer_versions}), opened AS (
    SELECT (SELECT coalesce(max(customer_sk), 0) FROM customer_history)
            + row_number() OVER (ORDER BY customer_id) AS customer_sk,
        *, DATE '2025-01-15', DATE '9999-12-31', true
    FROM (${customer_figures}) ANTI JOIN live USING (customer_id, customer_type, phone_count)
), judged AS (
    SELECT *, is_current AND (
        customer_sk NOT IN (SELECT customer_sk FROM live)
            OR customer_id IN (SELECT customer_id FROM opened)
    ) AS closes
    FROM customer_history
)
SELECT * EXCLUDE (created_date, closes) REPLACE (
    total_revenue::DOUBLE AS total_revenue,
    if(closes, DATE '2025-01-15', expiry_date) AS expiry_date,
    is_current AND NOT closes AS is_current)
FROM judged
UNION ALL
FROM opened
