WITH calls AS (
    SELECT *, call_timestamp::DATE AS call_day
    FROM (${calendar_calls})
    WHERE network_type IS NOT NULL
), grid AS (
    SELECT network_type, unnest((SELECT list(day) FROM (${calendar_days}))) AS call_date
    FROM (SELECT DISTINCT network_type FROM calls)
), reach AS (
    SELECT *, call_day + age::INTEGER AS call_date
    FROM (SELECT *, unnest(range(31)) AS age FROM calls)
)
SELECT network_type, call_date,
    coalesce(sum(revenue_naira) FILTER (age = 0), 0)::DOUBLE AS revenue,
    coalesce(sum(revenue_naira) FILTER (age < 7), 0)::DOUBLE AS revenue_7d,
    count(DISTINCT customer_id) FILTER (age < 7) AS customers_7d,
    coalesce(sum(revenue_naira) FILTER (age < day(call_date)), 0)::DOUBLE AS revenue_month_to_date
FROM grid LEFT JOIN reach USING (network_type, call_date)
GROUP BY ALL
