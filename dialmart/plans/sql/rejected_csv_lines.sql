SELECT file_name, line_no, line_text, status AS reason
FROM (${parsed_lines})
WHERE status NOT IN ('accepted', 'header', 'empty')
