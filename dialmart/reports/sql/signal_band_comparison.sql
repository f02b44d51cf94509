SELECT ${default_signal_band} AS default_band, ${strict_signal_band} AS strict_band,
    count(*) AS calls,
    count(*) FILTER (NOT call_success) AS failed_calls,
    failed_calls / nullif(count(call_success), 0) AS failure_rate
FROM call_records
GROUP BY default_band, strict_band
