SELECT rank() OVER (ORDER BY network_type) AS network_type_sk, *
FROM (SELECT network_type, count(network_type) AS count FROM call_records GROUP BY ALL)
WHERE count > 0
ORDER BY ALL
