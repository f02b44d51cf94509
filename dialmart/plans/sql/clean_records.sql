SELECT * FROM (${standardized_records}) WHERE call_timestamp IS NOT NULL
