SELECT list_min(months)::INTEGER AS cohort_month, month::INTEGER AS month_num,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(months, month)) AS active_customers,
    active_customers / cohort_size AS retention
FROM (
    SELECT months, unnest(range(list_min(months), 13)) AS month
    FROM (
        SELECT list(DISTINCT month(call_timestamp)) AS months
        FROM (${calendar_calls})
        GROUP BY customer_id
    )
)
GROUP BY cohort_month, month_num
