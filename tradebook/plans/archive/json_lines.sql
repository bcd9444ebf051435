SELECT * FROM (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS doc
    FROM ({{file_lines}})
) WHERE doc IS NOT NULL
