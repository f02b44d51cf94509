SELECT call_id, if(call_id IS NULL, 'missing', 'repeated') AS violation,
    count(*) AS row_count, count(DISTINCT call_records) AS distinct_rows
FROM call_records
GROUP BY call_id
HAVING call_id IS NULL OR row_count > 1
