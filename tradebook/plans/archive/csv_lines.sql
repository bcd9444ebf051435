SELECT *, string_split(first_line, ',') AS names, list_transform(string_split(line_text, ','), lambda c: nullif(c, '')) AS cells
FROM ({{file_lines}})
WHERE line_no > 1 AND first_line <> '' AND len(names) = len(cells)
