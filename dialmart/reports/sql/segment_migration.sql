WITH segments AS (
    SELECT customer_id, month(call_timestamp)::INTEGER AS month_num, ${revenue_segment} AS segment
    FROM (${calendar_calls})
    GROUP BY ALL
)
SELECT month_num, coalesce(earlier.segment, 'Inactive') AS from_type,
    coalesce(later.segment, 'Inactive') AS to_type, count(*) AS customers
FROM (SELECT * REPLACE (month_num + 1 AS month_num) FROM segments) AS earlier
FULL JOIN segments AS later USING (customer_id, month_num)
WHERE month_num BETWEEN 2 AND 12
GROUP BY ALL
