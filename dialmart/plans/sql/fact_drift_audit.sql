-- The fact was built from the staged records, so with its keys turned back it is those records.
WITH sides AS (
    SELECT * REPLACE (
        if(starts_with(tower_id, 'INVALID'), NULL, ifnull(tower_id, 'UNKNOWN')) AS tower_id)
    FROM (
        SELECT *, -1 AS side FROM (${records_with_doubles})
        UNION ALL
        SELECT * EXCLUDE (merge_action), 1 FROM (${staging_upsert})
    )
    WHERE customer_id IS NOT NULL AND year(call_timestamp) = 2024
),
unbalanced AS (
    SELECT DISTINCT call_id
    FROM (SELECT * EXCLUDE (side), sum(side) AS balance FROM sides GROUP BY ALL)
    WHERE balance != 0
),
cells AS (
    SELECT call_id, side, unnest(range(12)) AS place,
        unnest([
            'customer_id', 'phone_number', 'tower_id', 'call_type', 'call_duration_seconds',
            'data_usage_mb', 'signal_strength_dbm', 'call_timestamp', 'call_success',
            'revenue_naira', 'network_type', 'roaming'
        ]) AS name,
        unnest([
            customer_id, phone_number, tower_id, call_type, call_duration_seconds::TEXT,
            data_usage_mb::TEXT, signal_strength_dbm::TEXT, call_timestamp::TEXT, call_success::TEXT,
            revenue_naira::TEXT, network_type, roaming::TEXT
        ]) AS cell
    FROM sides
),
changed AS (
    SELECT DISTINCT call_id, place, name
    FROM cells
    GROUP BY call_id, place, name, cell
    HAVING min(side) = max(side)
),
calls AS (
    SELECT sides.call_id,
        CASE WHEN min(side) = 1 THEN 'missing' WHEN max(side) = -1 THEN 'surplus' ELSE 'changed' END
            AS drift,
        count(*) FILTER (side = -1) AS fact_rows,
        count(*) FILTER (side = 1) AS staging_rows,
        ifnull(sum(side * revenue_naira::DECIMAL(18, 2)), 0)::DOUBLE AS revenue_gap
    FROM sides JOIN unbalanced ON sides.call_id IS NOT DISTINCT FROM unbalanced.call_id
    GROUP BY sides.call_id
)
SELECT call_id, drift, fact_rows, staging_rows,
    if(drift = 'changed', (
        SELECT ifnull(string_agg(name, ',' ORDER BY place), '')
        FROM changed
        WHERE changed.call_id IS NOT DISTINCT FROM calls.call_id
    ), NULL) AS changed_columns,
    revenue_gap
FROM calls
