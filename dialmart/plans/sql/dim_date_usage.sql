SELECT strftime(day, '%Y%m%d')::INTEGER AS date_sk,
    day AS full_date,
    dayofweek(day)::INTEGER AS day_of_week,
    dayname(day) AS day_name,
    dayofmonth(day)::INTEGER AS day_of_month,
    dayofyear(day)::INTEGER AS day_of_year,
    weekofyear(day)::INTEGER AS week_of_year,
    month(day)::INTEGER AS month_num,
    monthname(day) AS month_name,
    quarter(day)::INTEGER AS quarter_num,
    year(day)::INTEGER AS year_num,
    isodow(day) > 5 AS is_weekend,
    false AS is_holiday,
    year_num AS fiscal_year,
    quarter_num AS fiscal_quarter,
    count(call_timestamp) AS calls,
    coalesce(sum(revenue_naira), 0)::DOUBLE AS revenue
FROM (${calendar_days})
LEFT JOIN (${calendar_calls}) ON call_timestamp::DATE = day
GROUP BY day
