SELECT *
FROM customer_history
WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY effective_date DESC, customer_sk DESC
) = 1
