SELECT rank() OVER (ORDER BY customer_id) AS customer_sk, *,
    DATE '2025-01-15' AS effective_date,
    DATE '9999-12-31' AS expiry_date,
    true AS is_current,
    TIMESTAMP '2025-01-15' AS created_date
FROM (${customer_figures})
