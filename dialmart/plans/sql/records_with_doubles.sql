-- The staged records, unchanged but for the type of their measures.
SELECT * REPLACE (
    call_duration_seconds::DOUBLE AS call_duration_seconds,
    data_usage_mb::DOUBLE AS data_usage_mb,
    signal_strength_dbm::DOUBLE AS signal_strength_dbm,
    revenue_naira::DOUBLE AS revenue_naira)
FROM call_records
