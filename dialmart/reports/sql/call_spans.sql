-- Each distinct call that took time at a real tower.
SELECT row_number() OVER () AS span, phone_number, tower_id, call_timestamp AS starts,
    call_timestamp + to_microseconds((call_duration_seconds::DECIMAL(30, 6) * 1000000)::BIGINT)
        AS ends
FROM (SELECT DISTINCT * FROM call_records)
WHERE call_timestamp IS NOT NULL AND call_duration_seconds > 0 AND ${real_tower}
