SELECT rank() OVER (ORDER BY phone_number) AS phone_sk, phone_number,
    regexp_full_match(phone_number, '[0-9]{11}') AS phone_valid,
    calls AS total_calls_from_phone,
    revenue::DOUBLE AS total_revenue_from_phone
FROM (
    SELECT phone_number, count(phone_number) AS calls, sum(revenue_naira) AS revenue
    FROM call_records
    GROUP BY ALL
)
WHERE calls > 0
