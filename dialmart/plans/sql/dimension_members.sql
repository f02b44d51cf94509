-- Each value that some records give each dimension.
SELECT DISTINCT dimension, member
FROM (
    UNPIVOT (
        SELECT customer_id, phone_number, call_type, network_type, ${folded_tower} AS tower_id
        FROM records
    ) ON * INTO NAME dimension VALUE member
)
