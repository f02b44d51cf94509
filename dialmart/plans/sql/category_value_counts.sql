SELECT column_name, value, count(*) AS row_count
FROM (
    UNPIVOT cdr_raw ON call_success, roaming, call_type,
        network_type INTO NAME column_name VALUE value
)
GROUP BY ALL
ORDER BY column_name, row_count DESC, value
