SELECT rank() OVER (ORDER BY id) AS tower_sk, id AS tower_id,
    if(id = 'UNKNOWN', 'needs_repair', 'Active') AS tower_status
FROM (SELECT DISTINCT ${folded_tower} AS id FROM call_records)
