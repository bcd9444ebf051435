SELECT *,
       CASE WHEN regexp_full_match(folder_name, '\d{4}-\d\d-\d\d') THEN try_cast(folder_name AS DATE) END AS trade_date,
       regexp_split_to_array(file_text, '\r?\n') AS lines
FROM day_files
