SELECT customer_id, count(*) AS calls,
    count(*) FILTER (NOT call_success) AS failed_calls,
    count(*) FILTER (signal_strength_dbm < -110) AS poor_signal_calls,
    min(call_timestamp) AS first_call,
    max(call_timestamp) AS last_call,
    first(phone_number ORDER BY call_timestamp DESC, phone_number) FILTER (phone_number IS NOT NULL)
        AS latest_phone,
    first(tower_id ORDER BY tower_calls DESC, tower_id) FILTER (${real_tower}) AS usual_tower
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, tower_id) AS tower_calls
    FROM (${calendar_calls})
)
GROUP BY ALL
