-- The waiting records are given their new time, and then cleaned like any others.
WITH waiting AS (
    SELECT DISTINCT *, call_timestamp AS raw_timestamp,
        try_strptime(call_timestamp, '%d/%m/%Y %H:%M') AS day_first,
        try_strptime(call_timestamp, '%Y-%m-%d %H') AS whole_hour
    FROM (${filled_records})
    WHERE ${parsed_call_time} IS NULL
),
records AS (
    SELECT * EXCLUDE (day_first, whole_hour)
        REPLACE (if(matched_format IS NULL, NULL, ifnull(day_first, whole_hour)) AS call_timestamp)
    FROM (
        SELECT *,
            CASE
                WHEN year(ifnull(day_first, whole_hour)) NOT BETWEEN 1 AND 9999 THEN NULL
                WHEN strftime(day_first, '%d/%m/%Y %H:%M') = raw_timestamp THEN 'dd/MM/yyyy HH:mm'
                WHEN strftime(whole_hour, '%Y-%m-%d %H') = raw_timestamp THEN 'yyyy-MM-dd HH'
            END AS matched_format
        FROM waiting
    )
)
FROM (${standard_spellings})
