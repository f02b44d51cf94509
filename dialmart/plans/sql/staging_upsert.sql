WITH latest AS (${latest_deliveries}), merged AS (
    SELECT *, 'kept' AS merge_action FROM call_records ANTI JOIN latest USING (call_id)
    UNION ALL
    SELECT *, 'updated' FROM latest SEMI JOIN call_records USING (call_id)
    UNION ALL
    SELECT *, 'inserted' FROM latest ANTI JOIN call_records USING (call_id)
)
FROM (WITH call_records AS (FROM merged) FROM (${records_with_doubles}))
