WITH call_records AS (
    SELECT * REPLACE (TRY_CAST(revenue_naira::VARCHAR AS DECIMAL(38, 2)) AS revenue_naira)
    FROM (${clean_records})
)
FROM (${top_customers_april})
