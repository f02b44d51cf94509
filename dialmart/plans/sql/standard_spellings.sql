-- Some records with one spelling for each flag, category and phone number.
SELECT * REPLACE (
    regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^234', '0') AS phone_number,
    array_to_string([
        CASE WHEN regexp_matches(run, '^\pL') THEN upper(run[1]) || lower(run[2:]) ELSE run END
        FOR run IN regexp_extract_all(call_type, '\pL+|\PL+|^$')], '') AS call_type,
    CASE
        WHEN lower(call_success) IN ('yes', 'true', '1', 'y') THEN true
        WHEN lower(call_success) IN ('no', 'false', '0', 'n') THEN false
    END AS call_success,
    upper(network_type) AS network_type,
    CASE
        WHEN lower(roaming) IN ('yes', 'true', '1', 'y') THEN true
        WHEN lower(roaming) IN ('no', 'false', '0', 'n') THEN false
    END AS roaming)
FROM records
