WITH RECURSIVE moves AS (
    SELECT lag(tower_id) OVER route AS source, tower_id AS target
    FROM (
        SELECT DISTINCT phone_number, call_timestamp, tower_id
        FROM call_records
        WHERE ${valid_phone} AND call_timestamp IS NOT NULL AND ${real_tower}
    )
    WINDOW route AS (PARTITION BY phone_number ORDER BY call_timestamp, tower_id)
    QUALIFY source <> target
        AND call_timestamp <= lag(call_timestamp) OVER route + INTERVAL 60 MINUTE
), towers AS (
    SELECT tower_id, count(*) FILTER (side = 'target') AS moves_in,
        count(*) FILTER (side = 'source') AS moves_out, count(*) OVER () AS n
    FROM (UNPIVOT moves ON source, target INTO NAME side VALUE tower_id)
    GROUP BY tower_id
), ranks(step, tower_id, moves_out, score) AS (
    SELECT 0, tower_id, moves_out, 1 / n FROM towers
    UNION ALL
    SELECT (SELECT max(step) + 1 FROM ranks), tower_id, moves_out,
        0.15 / n + 0.85 * (
            coalesce(received, 0)
            + (SELECT coalesce(sum(score), 0) FROM ranks WHERE moves_out = 0) / n)
    FROM towers
    LEFT JOIN (
        SELECT target, sum(score / moves_out) AS received
        FROM moves JOIN ranks ON source = tower_id
        GROUP BY ALL
    ) ON target = tower_id
    WHERE (SELECT max(step) FROM ranks) < 20
)
SELECT tower_id, moves_in, moves_out, score
FROM towers JOIN ranks USING (tower_id, moves_out)
WHERE step = 20
