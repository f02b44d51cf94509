WITH keyed AS (${keyed_records}),
stored AS (FROM keyed WHERE year(call_timestamp) = 2024),
gained AS (FROM keyed WHERE year(call_timestamp) IN (2023, 2025))
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY call_timestamp, gained) AS call_sk,
    *
FROM gained
