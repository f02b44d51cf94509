SELECT date_sk, day_name, calls, revenue,
    avg(calls) FILTER (NOT listed) OVER (PARTITION BY day_name) AS usual_calls
FROM (
    SELECT *, EXISTS (FROM holidays WHERE holiday_date = full_date) AS listed
    FROM (${dim_date_usage})
)
QUALIFY listed
