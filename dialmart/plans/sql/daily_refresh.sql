WITH filled AS (${filled_records}), distinct_rows AS (SELECT DISTINCT * FROM filled)
SELECT
    (SELECT count(*) FROM cdr_raw) AS rows_read,
    (SELECT count(*) FROM cdr_raw WHERE customer_id IS NULL OR phone_number IS NULL)
        AS dropped_missing_keys,
    (SELECT count(*) FROM filled) - (SELECT count(*) FROM distinct_rows) AS dropped_duplicates,
    (SELECT count(*) FROM distinct_rows WHERE ${parsed_call_time} IS NULL) AS dropped_bad_timestamp,
    count(*) AS rows_written,
    count(*) FILTER (NOT phone_valid) AS invalid_phones,
    count(*) FILTER (NOT signal_valid) AS invalid_signals,
    (SELECT median(signal_strength_dbm) FROM (${raw_without_nan})
     WHERE customer_id IS NOT NULL AND phone_number IS NOT NULL) AS signal_median,
    quantile_cont(revenue_naira, 0.8) AS revenue_threshold
FROM (${processed_records})
