SELECT *, count(*) OVER (PARTITION BY raw) AS copies
FROM (${raw_without_nan}) AS raw
QUALIFY copies > 1
