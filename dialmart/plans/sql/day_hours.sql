-- The 24 hours, described by a clock that runs through one day.
SELECT hour(clock)::INTEGER AS time_sk,
    strftime(clock, '%H:%M:%S') AS time_value,
    time_sk AS hour_24,
    strftime(clock, '%I')::INTEGER AS hour_12,
    strftime(clock, '%p') AS am_pm,
    period AS time_period,
    time_sk BETWEEN 8 AND 17 AS is_business_hours
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-02', INTERVAL 1 HOUR) AS hours(clock)
ASOF JOIN (
    VALUES (0, 'Night'), (6, 'Morning'), (12, 'Afternoon'), (18, 'Evening'), (22, 'Night')
) AS periods(first_hour, period) ON hour(clock) >= first_hour
