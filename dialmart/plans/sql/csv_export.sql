SELECT * REPLACE (
    nullif(call_id, '') AS call_id,
    nullif(customer_id, '') AS customer_id,
    nullif(phone_number, '') AS phone_number,
    nullif(tower_id, '') AS tower_id,
    nullif(call_type, '') AS call_type,
    nullif(network_type, '') AS network_type)
FROM (${records_with_doubles})
