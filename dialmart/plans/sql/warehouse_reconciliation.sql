SELECT outcome, count(cause) AS calls, coalesce(sum(revenue_naira), 0)::DOUBLE AS revenue
FROM unnest(['no_customer', 'no_timestamp', 'outside_calendar', 'loaded_without_tower', 'loaded'])
    AS outcomes(outcome)
LEFT JOIN (
    SELECT revenue_naira, CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN call_timestamp IS NULL THEN 'no_timestamp'
        WHEN year(call_timestamp) <> 2024 THEN 'outside_calendar'
        WHEN starts_with(tower_id, 'INVALID') THEN 'loaded_without_tower'
        ELSE 'loaded'
    END AS cause
    FROM call_records
) ON cause = outcome
GROUP BY ALL
