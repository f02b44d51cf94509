WITH sizes(table_name, row_count) AS (
    SELECT 'dim.call_type', count(DISTINCT call_type) FROM call_records
    UNION ALL SELECT 'dim.network_type', count(DISTINCT network_type) FROM call_records
    UNION ALL SELECT 'dim.customer', count(DISTINCT customer_id) FROM call_records
    UNION ALL SELECT 'dim.phone', count(DISTINCT phone_number) FROM call_records
    UNION ALL SELECT 'dim.tower', count(DISTINCT ${folded_tower}) FROM call_records
    UNION ALL SELECT 'fact.call_details', count(*) FROM (${calendar_calls})
)
SELECT *, if(row_count > 0, 1, NULL)::BIGINT AS min_key, nullif(row_count, 0) AS max_key FROM sizes
UNION ALL SELECT 'dim.time', 24, 0, 23
UNION ALL SELECT 'dim.date', 366, 20240101, 20241231
