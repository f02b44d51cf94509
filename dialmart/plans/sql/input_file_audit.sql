SELECT file_name, header_ok,
    count(*) FILTER (line_no <> 1) AS data_lines,
    count(*) FILTER (status = 'empty') AS empty_lines,
    count(*) FILTER (status = 'accepted') AS accepted_lines,
    data_lines - empty_lines - accepted_lines AS rejected_lines
FROM (${parsed_lines})
GROUP BY ALL
