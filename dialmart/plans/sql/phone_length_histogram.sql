SELECT stage, length(phone)::INTEGER AS phone_length, count(*) AS row_count
FROM (
    SELECT 'raw' AS stage, phone_number AS phone FROM cdr_raw
    UNION ALL
    SELECT 'standardized',
        regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^234', '0')
    FROM cdr_raw
)
WHERE phone IS NOT NULL
GROUP BY ALL
