WITH calls AS (
    SELECT DISTINCT phone_number, call_timestamp, call_success, call_id
    FROM call_records
    WHERE ${valid_phone} AND call_timestamp IS NOT NULL
)
SELECT failure.phone_number,
    min(failure.call_timestamp) AS first_failure,
    max(failure.call_timestamp) AS last_failure,
    count(*) AS failures,
    success.call_timestamp AS recovered_at
FROM (FROM calls WHERE NOT call_success) AS failure
ASOF LEFT JOIN (FROM calls WHERE call_success) AS success
    ON failure.phone_number = success.phone_number
        AND failure.call_timestamp <= success.call_timestamp
GROUP BY ALL
HAVING failures >= 3
