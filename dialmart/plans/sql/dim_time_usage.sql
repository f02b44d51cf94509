SELECT hours.*, count(call_timestamp) AS calls, coalesce(sum(revenue_naira), 0)::DOUBLE AS revenue
FROM (${day_hours}) AS hours
LEFT JOIN (${calendar_calls}) ON hour(call_timestamp) = time_sk
GROUP BY ALL
