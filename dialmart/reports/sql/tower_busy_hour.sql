SELECT tower_id, month(hour)::INTEGER AS month_num,
    first(hour ORDER BY calls DESC, hour) AS busy_hour,
    max(calls) AS busy_hour_calls,
    sum(calls)::BIGINT AS month_calls
FROM (
    SELECT tower_id, date_trunc('hour', call_timestamp) AS hour, count(*) AS calls
    FROM call_records
    WHERE year(call_timestamp) = 2024 AND ${real_tower}
    GROUP BY ALL
)
GROUP BY ALL
