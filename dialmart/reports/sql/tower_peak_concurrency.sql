WITH spans AS MATERIALIZED (${call_spans})
SELECT tower_id, count(*) AS calls, max(load) AS peak_calls,
    first(starts ORDER BY load DESC, starts) AS peak_at
FROM (
    SELECT own.span, tower_id, own.starts, count(*) AS load
    FROM spans AS own JOIN spans AS running USING (tower_id)
    WHERE running.starts <= own.starts AND own.starts < running.ends
    GROUP BY ALL
)
GROUP BY ALL
