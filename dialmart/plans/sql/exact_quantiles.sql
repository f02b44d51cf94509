WITH measures AS (
    SELECT call_duration_seconds, data_usage_mb, signal_strength_dbm, revenue_naira
    FROM (${records_with_doubles})
    UNION ALL
    SELECT NULL, NULL, NULL, NULL
)
SELECT measure, count(value) AS value_count, median(value) AS p50, quantile_cont(value, 0.8) AS p80
FROM measures UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
GROUP BY ALL
