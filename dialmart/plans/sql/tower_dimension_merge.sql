SELECT *, false AS is_new FROM known_towers
UNION ALL
SELECT (SELECT coalesce(max(tower_sk), 0) FROM known_towers) + row_number() OVER (ORDER BY id),
    id, if(id = 'UNKNOWN', 'needs_repair', 'Active'), true
FROM (SELECT ${folded_tower} AS id FROM call_feed EXCEPT SELECT tower_id FROM known_towers)
