-- The staged records that the warehouse covers.
SELECT * FROM call_records WHERE customer_id IS NOT NULL AND year(call_timestamp) = 2024
