-- The distinct filled records in standard spelling, undated ones included.
WITH records AS (
    SELECT * REPLACE (${parsed_call_time} AS call_timestamp)
    FROM (SELECT DISTINCT * FROM (${filled_records}))
)
FROM (${standard_spellings})
