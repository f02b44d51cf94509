WITH marked AS (
    SELECT *, call_timestamp > INTERVAL 30 MINUTE
        + lag(call_timestamp) OVER (PARTITION BY phone_number ORDER BY call_timestamp) AS opens
    FROM call_feed
    WHERE ${valid_phone} AND call_timestamp IS NOT NULL
)
SELECT phone_number, min(call_timestamp) AS session_start, max(call_timestamp) AS session_end,
    count(*) AS deliveries, count(*) FILTER (NOT call_success) AS failed_deliveries
FROM (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY phone_number ORDER BY call_timestamp) AS session
    FROM marked
)
GROUP BY phone_number, session
