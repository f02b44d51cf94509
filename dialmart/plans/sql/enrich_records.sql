-- A revenue is above the interpolated percentile just if it is above the lower neighbour.
WITH threshold AS (
    SELECT revenue_naira::DOUBLE AS revenue
    FROM call_records
    WHERE revenue_naira IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY revenue_naira) - 1 = (count(*) OVER () - 1) * 4 // 5
)
SELECT *,
    round_even(call_duration_seconds / 60 * 100, 0) / 100 + 0.0 AS call_duration_minutes,
    monthname(call_timestamp) AS call_month,
    hour(call_timestamp)::INTEGER AS call_hour,
    dayname(call_timestamp) AS day_of_week,
    coalesce(revenue_naira > (SELECT revenue FROM threshold), false) AS high_value_customer,
    ${default_signal_band} AS signal_quality
FROM (${records_with_doubles})
