WITH raw AS (${raw_without_nan}), sets AS (
    SELECT count(*) AS copies, * FROM raw GROUP BY ALL
), cells AS (
    SELECT max(non_null_count + null_count) AS row_count, sum(null_count)::BIGINT AS null_cells
    FROM (${profile_columns})
    WHERE stage = 'raw'
)
SELECT row_count, 13 AS column_count, null_cells,
    round_even(10000 * null_cells / nullif(13 * row_count, 0), 0) / 100 AS missing_pct,
    (SELECT coalesce(sum(copies - 1), 0) FROM sets)::BIGINT AS surplus_duplicates,
    (SELECT coalesce(sum(copies), 0) FROM sets WHERE copies > 1)::BIGINT AS rows_in_duplicate_sets,
    (SELECT count(*) FROM raw WHERE call_duration_seconds < 0) AS negative_durations
FROM cells
