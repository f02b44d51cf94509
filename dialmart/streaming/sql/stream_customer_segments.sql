WITH call_records AS (${latest_deliveries})
SELECT customer_id, total_calls, total_revenue, customer_type FROM (${customer_figures})
