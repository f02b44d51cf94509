-- The raw records that have keys, with their defaults filled in.
SELECT * REPLACE (
    coalesce(tower_id, 'UNKNOWN') AS tower_id,
    coalesce(call_duration_seconds, 0) AS call_duration_seconds,
    coalesce(data_usage_mb, 0) AS data_usage_mb,
    coalesce(signal_strength_dbm, median(signal_strength_dbm) OVER ()) AS signal_strength_dbm)
FROM (${raw_without_nan})
WHERE customer_id IS NOT NULL AND phone_number IS NOT NULL
