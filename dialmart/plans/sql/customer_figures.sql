SELECT customer_id,
    ${revenue_segment} AS customer_type,
    count(*) AS total_calls,
    sum(revenue_naira)::DOUBLE AS total_revenue,
    count(DISTINCT phone_number) AS phone_count
FROM call_records
GROUP BY ALL
HAVING customer_id IS NOT NULL
