WITH hit AS (
    SELECT tower_id, outage_start, customer_id,
        count(*) AS failed_calls,
        min(call_timestamp) AS first_failure,
        max(call_timestamp) AS last_failure,
        ifnull(sum(revenue_naira), 0)::DOUBLE AS charged
    FROM (${tower_outages}) JOIN call_records USING (tower_id)
    WHERE customer_id IS NOT NULL AND NOT call_success
        AND call_timestamp >= outage_start AND call_timestamp < outage_end
    GROUP BY tower_id, outage_start, customer_id
)
SELECT *, (
    SELECT min(call_timestamp)
    FROM call_records
    WHERE customer_id = hit.customer_id AND call_success AND call_timestamp > last_failure
) AS next_success
FROM hit
