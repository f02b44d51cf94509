SELECT phone_number, customer_id, count(*) OVER (PARTITION BY phone_number) AS customers,
    count(*) AS calls, min(call_timestamp) AS first_call, max(call_timestamp) AS last_call
FROM call_records
WHERE customer_id IS NOT NULL AND ${valid_phone}
GROUP BY phone_number, customer_id
QUALIFY customers > 1
