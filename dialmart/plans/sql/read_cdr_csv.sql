SELECT * EXCLUDE (line_text, header_ok, status) REPLACE (
    call_duration_seconds::DOUBLE AS call_duration_seconds,
    data_usage_mb::DOUBLE AS data_usage_mb,
    signal_strength_dbm::DOUBLE AS signal_strength_dbm,
    revenue_naira::DOUBLE AS revenue_naira)
FROM (${parsed_lines})
WHERE status = 'accepted'
