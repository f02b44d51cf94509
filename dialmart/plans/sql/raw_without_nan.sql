-- The raw records, with NaN read as null. It is found as text: Parquet statistics leave NaN out,
-- and DuckDB may fold isnan away on their word.
SELECT * REPLACE (
    if(call_duration_seconds::VARCHAR LIKE '%nan', NULL, call_duration_seconds)
        AS call_duration_seconds,
    if(data_usage_mb::VARCHAR LIKE '%nan', NULL, data_usage_mb) AS data_usage_mb,
    if(signal_strength_dbm::VARCHAR LIKE '%nan', NULL, signal_strength_dbm) AS signal_strength_dbm,
    if(revenue_naira::VARCHAR LIKE '%nan', NULL, revenue_naira) AS revenue_naira)
FROM cdr_raw
