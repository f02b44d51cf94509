WITH judged AS (
    SELECT *, CASE
        WHEN call_id IS NULL THEN 'call_id_missing'
        WHEN NOT regexp_full_match(call_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN 'call_id_not_uuid'
        WHEN length(customer_id) > 255 THEN 'customer_id_too_long'
        WHEN length(phone_number) > 20 THEN 'phone_number_too_long'
        WHEN length(tower_id) > 255 THEN 'tower_id_too_long'
        WHEN length(call_type) > 10 THEN 'call_type_too_long'
        WHEN length(network_type) > 10 THEN 'network_type_too_long'
        WHEN round(signal_strength_dbm) NOT BETWEEN -2147483648 AND 2147483647
            THEN 'signal_strength_dbm_out_of_range'
        WHEN abs(revenue_naira) >= 99999999.995 THEN 'revenue_naira_out_of_range'
        WHEN lower(call_id) NOT IN (
            SELECT call_id FROM (${staging_conform})
        ) THEN 'call_id_repeated'
    END AS rule
    FROM (${cdr_etl_strict})
)
SELECT * FROM judged WHERE rule IS NOT NULL
