WITH spans AS MATERIALIZED (FROM (${call_spans}) WHERE ${valid_phone})
SELECT phone_number, count(*) AS calls,
    count(*) FILTER (overlapped) AS overlapping_calls,
    min(starts) FILTER (overlapped) AS first_overlap
FROM (
    SELECT *, EXISTS (
        FROM spans AS other
        WHERE other.phone_number = own.phone_number AND other.tower_id <> own.tower_id
            AND other.starts <= own.starts AND own.starts < other.ends
    ) AS overlapped
    FROM spans AS own
)
GROUP BY ALL
HAVING overlapping_calls > 0
