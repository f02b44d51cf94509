CASE
    WHEN strftime(
        try_strptime(call_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'
    ) = call_timestamp
        AND call_timestamp BETWEEN '0001' AND '9999-99'
    THEN try_strptime(call_timestamp, '%Y-%m-%d %H:%M:%S')
END
