SELECT * FROM (${raw_without_nan}) WHERE call_duration_seconds < 0
