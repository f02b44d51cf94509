-- Infinity stands in for a missing signal while the batch rules run, so that no median fills it.
WITH marked AS (
    SELECT * REPLACE (coalesce(signal_strength_dbm, 'Infinity') AS signal_strength_dbm),
        signal_strength_dbm IS NULL AS no_signal
    FROM (${raw_without_nan})
), call_records AS (
    WITH cdr_raw AS (FROM marked)
    SELECT * EXCLUDE (no_signal) REPLACE (
        if(no_signal, NULL, signal_strength_dbm) AS signal_strength_dbm
    )
    FROM (${clean_records})
)
FROM (${validate_records})
