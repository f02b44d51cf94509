WITH validated AS (${validate_records}), flags AS (
    SELECT 'phone_valid' AS name, phone_valid AS flag, phone_number IS NOT NULL AS present
    FROM validated
    UNION ALL
    SELECT 'signal_valid', signal_valid, signal_strength_dbm IS NOT NULL FROM validated
)
SELECT flag_name,
    count(name) AS total_rows,
    count(name) FILTER (present) AS present_rows,
    count(name) FILTER (flag) AS valid_rows,
    count(name) FILTER (NOT flag) AS invalid_rows,
    count(name) FILTER (flag IS NULL) AS unknown_rows,
    count(name) FILTER (flag IS NOT true) AS not_valid_rows
FROM (VALUES ('phone_valid'), ('signal_valid')) AS names(flag_name)
LEFT JOIN flags ON name = flag_name
GROUP BY ALL
