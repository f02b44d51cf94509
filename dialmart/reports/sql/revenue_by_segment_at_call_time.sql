SELECT month_num, coalesce(held, 'Unknown') AS customer_type,
    count(*) AS calls, coalesce(sum(revenue_naira), 0)::DOUBLE AS revenue
FROM (
    SELECT month(call_timestamp)::INTEGER AS month_num, revenue_naira, (
        SELECT customer_type
        FROM customer_history AS version
        WHERE version.customer_id = calls.customer_id
            AND effective_date <= call_timestamp::DATE AND call_timestamp::DATE < expiry_date
        ORDER BY effective_date DESC, customer_sk DESC
        LIMIT 1
    ) AS held
    FROM (${calendar_calls}) AS calls
)
GROUP BY ALL
