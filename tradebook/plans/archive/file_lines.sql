SELECT * FROM (
    SELECT * EXCLUDE (file_text, lines), lines[1] AS first_line,
           generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM ({{dated_files}})
) WHERE line_text <> ''
