SELECT strftime(first_call, '%Y-%m') AS year_month,
    count(*) AS repeated_calls,
    sum(row_count - 1)::BIGINT AS surplus_rows,
    count(*) FILTER (list_unique(charges) > 1) AS disputed_calls,
    coalesce(sum(list_sum(charges[:-2])), 0)::DOUBLE AS overstated_at_least,
    coalesce(sum(list_sum(charges[2:])), 0)::DOUBLE AS overstated_at_most
FROM (
    SELECT min(call_timestamp) AS first_call, count(*) AS row_count,
        list(revenue_naira ORDER BY revenue_naira) FILTER (revenue_naira IS NOT NULL) AS charges
    FROM (${calendar_calls})
    GROUP BY call_id
    HAVING count(call_id) > 1
)
GROUP BY ALL
