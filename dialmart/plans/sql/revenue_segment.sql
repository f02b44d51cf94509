CASE
    WHEN sum(revenue_naira) > 800 * count(revenue_naira) THEN 'Premium'
    WHEN sum(revenue_naira) > 300 * count(revenue_naira) THEN 'Standard'
    ELSE 'Basic'
END
