-- The raw records after all three stages. Each stage reads the one before as call_records.
WITH call_records AS (
    WITH call_records AS (${clean_records})
    FROM (${validate_records})
)
FROM (${enrich_records})
