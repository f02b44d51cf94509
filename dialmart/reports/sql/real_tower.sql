(tower_id <> 'UNKNOWN' AND NOT starts_with(tower_id, 'INVALID'))
