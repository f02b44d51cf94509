SELECT ${folded_tower} AS tower_id, date_trunc('hour', call_timestamp) AS hour_start,
    count(*) AS calls,
    count(*) FILTER (NOT call_success) AS failed_calls,
    avg(signal_strength_dbm::DOUBLE) FILTER (signal_strength_dbm BETWEEN -120 AND -30)
        AS mean_signal
FROM call_records
WHERE call_timestamp IS NOT NULL
GROUP BY ALL
