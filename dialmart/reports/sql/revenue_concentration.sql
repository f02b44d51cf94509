SELECT customer_id, row_number() OVER ranking AS place, total::DOUBLE AS revenue,
    (sum(total) OVER ranking)::DOUBLE AS running_revenue,
    running_revenue / nullif(sum(total) OVER (), 0)::DOUBLE AS running_share
FROM (SELECT customer_id, sum(revenue_naira) AS total FROM (${calendar_calls}) GROUP BY ALL)
WHERE total IS NOT NULL
WINDOW ranking AS (ORDER BY total DESC, customer_id)
