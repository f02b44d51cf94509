if(NOT starts_with(tower_id, 'INVALID'), tower_id, 'UNKNOWN')
