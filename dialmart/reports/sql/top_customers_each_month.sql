SELECT month_num,
    (row_number() OVER (PARTITION BY month_num ORDER BY total DESC, customer_id))::INTEGER AS place,
    customer_id, calls, total::DOUBLE AS revenue,
    revenue / nullif(sum(total) OVER (PARTITION BY month_num), 0)::DOUBLE AS revenue_share
FROM (
    SELECT month(call_timestamp)::INTEGER AS month_num, customer_id,
        count(*) AS calls, sum(revenue_naira) AS total
    FROM (${calendar_calls})
    GROUP BY ALL
)
WHERE total IS NOT NULL
QUALIFY place <= 10
