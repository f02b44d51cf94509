SELECT *, quantile_cont(total_revenue, 0.8) OVER () AS customer_threshold
FROM (
    SELECT customer_id,
        sum(revenue_naira::DECIMAL(18, 2))::DOUBLE AS total_revenue,
        count(*) AS total_calls,
        count(*) FILTER (high_value_customer) AS high_value_calls
    FROM (${enrich_records})
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY total_revenue > customer_threshold
