SELECT * FROM (${records_with_doubles}) ORDER BY call_timestamp, COLUMNS(*) LIMIT 5
