WITH keyed AS (FROM (${keyed_records}) WHERE year(call_timestamp) = 2024)
SELECT row_number() OVER (ORDER BY call_timestamp, keyed) AS call_sk, * FROM keyed
