-- The record of the delivery that counts for each call.
SELECT * EXCLUDE (delivery_id, received_at)
FROM call_feed
WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at DESC, delivery_id DESC) = 1
