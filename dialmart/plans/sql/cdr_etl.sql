WITH cdr_raw AS MATERIALIZED (SELECT * EXCLUDE (file_name, line_no) FROM (${read_cdr_csv}))
FROM (${processed_records})
