WITH segments AS (SELECT customer_id, ${revenue_segment} AS segment FROM call_records GROUP BY ALL)
SELECT coalesce(month, 'ALL') AS year_month, coalesce(segment, 'ALL') AS customer_type,
    count(*) AS calls,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(revenue_naira), 0)::DOUBLE AS revenue,
    coalesce(sum(revenue_naira) FILTER (roaming), 0)::DOUBLE AS roaming_revenue,
    revenue / customers AS revenue_per_customer
FROM (SELECT *, strftime(call_timestamp, '%Y-%m') AS month FROM (${calendar_calls}))
JOIN segments USING (customer_id)
GROUP BY CUBE (month, segment)
HAVING calls > 0
