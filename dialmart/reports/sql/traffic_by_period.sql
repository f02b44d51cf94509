SELECT quarter(call_timestamp)::INTEGER AS quarter_num,
    isodow(call_timestamp) > 5 AS is_weekend,
    time_period,
    coalesce(call_type, 'UNKNOWN') AS call_type,
    coalesce(network_type, 'UNKNOWN') AS network_type,
    count(*) AS calls,
    coalesce(sum(call_duration_seconds), 0)::DOUBLE / 60 AS minutes,
    coalesce(sum(data_usage_mb), 0)::DOUBLE AS data_mb,
    coalesce(sum(revenue_naira), 0)::DOUBLE AS revenue
FROM (${calendar_calls})
JOIN (${day_hours}) ON hour(call_timestamp) = time_sk
GROUP BY ALL
