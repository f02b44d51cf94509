SELECT rank() OVER (ORDER BY call_type) AS call_type_sk, *
FROM (SELECT call_type, count(call_type) AS total_calls FROM call_records GROUP BY ALL)
WHERE total_calls > 0
