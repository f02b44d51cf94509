WITH typed AS (
    SELECT DISTINCT * REPLACE (
        lower(call_id) AS call_id,
        TRY_CAST(round(signal_strength_dbm) AS INTEGER) AS signal_strength_dbm,
        TRY_CAST(revenue_naira::VARCHAR AS DECIMAL(10, 2)) AS revenue_naira)
    FROM (${cdr_etl_strict}) AS processed
    WHERE regexp_full_match(call_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        AND greatest(length(customer_id), length(tower_id)) <= 255
        AND length(phone_number) <= 20
        AND greatest(length(call_type), length(network_type), 0) <= 10
        AND coalesce(round(processed.signal_strength_dbm), 0) BETWEEN -2147483648 AND 2147483647
        AND coalesce(abs(processed.revenue_naira), 0) < 99999999.995
)
FROM typed
QUALIFY count(*) OVER (PARTITION BY call_id) = 1
