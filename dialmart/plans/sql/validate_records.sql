SELECT *,
    coalesce(regexp_full_match(phone_number, '[0-9]{11}'), false) AS phone_valid,
    signal_strength_dbm BETWEEN -120 AND -30 AS signal_valid
FROM (${records_with_doubles})
