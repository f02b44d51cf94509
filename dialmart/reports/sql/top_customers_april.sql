SELECT customer_id, 'April' AS month_name, count(*) AS calls, sum(revenue_naira)::DOUBLE AS revenue
FROM (${calendar_calls})
WHERE month(call_timestamp) = 4
GROUP BY customer_id
ORDER BY sum(revenue_naira) DESC NULLS FIRST, customer_id
LIMIT 10
