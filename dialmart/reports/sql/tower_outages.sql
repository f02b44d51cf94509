WITH hours AS (FROM (${stream_tower_hourly}) WHERE tower_id != 'UNKNOWN'),
judged AS (
    SELECT hours.*, other_failed / other_calls AS usual_rate,
        ifnull(failed_calls > 0 AND failed_calls * other_calls >= 4 * other_failed * calls, false)
            AS is_bad
    FROM hours, LATERAL (
        SELECT sum(other.calls) AS other_calls, sum(other.failed_calls) AS other_failed
        FROM hours other
        WHERE other.tower_id = hours.tower_id AND other.hour_start::DATE != hours.hour_start::DATE
    )
),
chained AS (
    SELECT *,
        lag(is_bad) OVER timeline AND hour_start <= lag(hour_start) OVER timeline + INTERVAL 6 HOUR
            AS continues
    FROM judged
    WINDOW timeline AS (PARTITION BY tower_id ORDER BY hour_start)
),
spans AS (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY tower_id ORDER BY hour_start) AS span
    FROM chained
    WHERE is_bad
)
SELECT tower_id,
    min(hour_start) AS outage_start,
    max(hour_start) + INTERVAL 1 HOUR AS outage_end,
    count(*) AS bad_hours,
    sum(spans.calls)::BIGINT AS calls,
    sum(spans.failed_calls)::BIGINT AS failed_calls,
    sum(spans.failed_calls) / sum(spans.calls) AS failure_rate,
    arg_min(spans.usual_rate, hour_start) AS usual_rate
FROM spans
GROUP BY tower_id, span
HAVING sum(spans.failed_calls) >= 5
