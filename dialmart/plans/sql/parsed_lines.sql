-- Every CSV line with its status and its cells by column name.
WITH split AS (
    SELECT *,
        regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
            AS well_quoted,
        [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM cdr_lines
), headers AS (
    SELECT file_name, fields AS names
    FROM split
    WHERE line_no = 1 AND well_quoted AND list_bool_and([
        len([name FOR name IN fields IF name = wanted]) = 1
        FOR wanted IN [
            'call_id', 'customer_id', 'phone_number', 'tower_id', 'call_type',
            'call_duration_seconds', 'data_usage_mb', 'signal_strength_dbm', 'call_timestamp',
            'call_success', 'revenue_naira', 'network_type', 'roaming']])
), present AS (
    SELECT *, [
        CASE WHEN field NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN field END FOR field IN fields] AS cells
    FROM split LEFT JOIN headers USING (file_name)
), named AS (
    SELECT *,
        cells[list_position(names, 'call_id')] AS call_id,
        cells[list_position(names, 'customer_id')] AS customer_id,
        cells[list_position(names, 'phone_number')] AS phone_number,
        cells[list_position(names, 'tower_id')] AS tower_id,
        cells[list_position(names, 'call_type')] AS call_type,
        cells[list_position(names, 'call_duration_seconds')] AS call_duration_seconds,
        cells[list_position(names, 'data_usage_mb')] AS data_usage_mb,
        cells[list_position(names, 'signal_strength_dbm')] AS signal_strength_dbm,
        cells[list_position(names, 'call_timestamp')] AS call_timestamp,
        cells[list_position(names, 'call_success')] AS call_success,
        cells[list_position(names, 'revenue_naira')] AS revenue_naira,
        cells[list_position(names, 'network_type')] AS network_type,
        cells[list_position(names, 'roaming')] AS roaming
    FROM present
)
SELECT * EXCLUDE (well_quoted, fields, names, cells),
    names IS NOT NULL AS header_ok,
    CASE
        WHEN line_no = 1 THEN if(header_ok, 'header', 'unusable_header')
        WHEN line_text = '' THEN 'empty'
        WHEN NOT header_ok THEN 'file_refused'
        WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN list_bool_or([
            NOT regexp_full_match(measure, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            FOR measure IN [
                call_duration_seconds, data_usage_mb, signal_strength_dbm, revenue_naira]
        ]) THEN 'bad_number'
        ELSE 'accepted'
    END AS status
FROM named
