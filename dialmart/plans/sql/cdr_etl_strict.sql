WITH readable AS (
    FROM cdr_raw WHERE call_timestamp IS NULL OR ${parsed_call_time} IS NOT NULL
), call_records AS (
    WITH cdr_raw AS (FROM readable), call_records AS (${standardized_records})
    FROM (${validate_records})
)
SELECT * EXCLUDE (high_value_customer, signal_quality)
        REPLACE (month(call_timestamp)::INTEGER AS call_month),
    high_value_customer AS high_value_customers,
    ${strict_signal_band} AS signal_quality
FROM (${enrich_records})
