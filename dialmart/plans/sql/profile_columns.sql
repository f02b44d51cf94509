WITH raw AS (${raw_without_nan}), counts AS (
    SELECT 'raw' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM raw
    UNION ALL
    SELECT 'keyed', count(*), count(COLUMNS(*)) FROM raw
    WHERE customer_id IS NOT NULL AND phone_number IS NOT NULL
    UNION ALL
    SELECT 'filled', count(*), count(COLUMNS(*)) FROM (${filled_records})
)
SELECT stage, column_name,
    if(column_name IN (
        'call_duration_seconds', 'data_usage_mb', 'signal_strength_dbm', 'revenue_naira'
    ), 'double', 'string') AS data_type,
    non_null_count,
    row_count - non_null_count AS null_count
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, row_count))
        INTO NAME column_name VALUE non_null_count
)
