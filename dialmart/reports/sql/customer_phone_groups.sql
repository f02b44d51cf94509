WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, phone_number
    FROM call_records
    WHERE customer_id IS NOT NULL AND ${valid_phone}
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM call_records WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach
    JOIN uses AS own ON own.customer_id = reached
    JOIN uses AS other USING (phone_number)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
