SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original, len(content) AS lines
FROM (
    SELECT file_name, list((line_no, line_text) ORDER BY line_no) AS content
    FROM cdr_lines
    GROUP BY ALL
)
QUALIFY file_name <> original
