SELECT lookup, count(selected) AS calls, sum(revenue_naira)::DOUBLE AS revenue
FROM unnest(['customer', 'date', 'time', 'call_type', 'network_type', 'tower', 'phone'])
    AS lookups(lookup)
LEFT JOIN (
    SELECT revenue_naira, unnest([
        if(customer_id = 'CU000544', 'customer', NULL),
        if(call_timestamp::DATE = '2024-04-30', 'date', NULL),
        if(hour(call_timestamp) = 9, 'time', NULL),
        if(call_type = 'Video-Call', 'call_type', NULL),
        if(network_type = '5G', 'network_type', NULL),
        if(tower_id = 'TW0001', 'tower', NULL),
        if(phone_number = '05500000103', 'phone', NULL)]) AS selected
    FROM (${calendar_calls})
) ON selected = lookup
GROUP BY ALL
