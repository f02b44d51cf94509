WITH latest AS (${latest_deliveries}), fates AS (
    SELECT call_timestamp, revenue_naira, 'kept' AS fate
    FROM call_records ANTI JOIN latest USING (call_id)
    UNION ALL
    SELECT call_timestamp, revenue_naira, 'removed'
    FROM call_records SEMI JOIN latest USING (call_id)
    UNION ALL
    SELECT call_timestamp, revenue_naira, 'added' FROM latest
)
SELECT call_timestamp::DATE AS call_date,
    count(*) FILTER (fate <> 'added') AS calls_before,
    count(*) FILTER (fate <> 'removed') AS calls_after,
    coalesce(sum(revenue_naira) FILTER (fate <> 'added'), 0)::DOUBLE AS revenue_before,
    coalesce(sum(revenue_naira) FILTER (fate <> 'removed'), 0)::DOUBLE AS revenue_after
FROM fates
WHERE call_timestamp IS NOT NULL
GROUP BY ALL
HAVING bool_or(fate <> 'kept')
