SELECT ${folded_tower} AS tower_id, coalesce(network_type, 'UNKNOWN') AS network_type,
    count(*) AS calls,
    count(*) FILTER (NOT call_success) / nullif(count(call_success), 0) AS failure_rate,
    count(*) FILTER (NOT signal_valid) AS invalid_signals,
    median(signal_strength_dbm) FILTER (signal_valid) AS median_signal,
    count(*) FILTER (signal_valid AND signal_strength_dbm < -110)
        / nullif(count(*) FILTER (signal_valid), 0) AS poor_signal_share
FROM (${validate_records})
GROUP BY ALL
