WITH filled AS (${filled_records})
SELECT call_id, customer_id, phone_number, call_timestamp, reason
FROM (
    SELECT *, if(customer_id IS NULL, 'missing_customer', 'missing_phone') AS reason
    FROM cdr_raw
    WHERE customer_id IS NULL OR phone_number IS NULL
    UNION ALL
    SELECT *, 'duplicate' FROM (FROM filled EXCEPT ALL SELECT DISTINCT * FROM filled)
    UNION ALL
    SELECT DISTINCT *, 'bad_timestamp' FROM filled WHERE ${parsed_call_time} IS NULL
)
