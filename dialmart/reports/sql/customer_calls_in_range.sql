SELECT *
FROM (${records_with_doubles})
WHERE customer_id = 'CU000544'
    AND call_timestamp >= TIMESTAMP '2024-04-01 00:00:00'
    AND call_timestamp <= TIMESTAMP '2024-04-30 00:00:00'
