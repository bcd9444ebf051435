SELECT * EXCLUDE (folder_name) FROM ({{position_lines}}) WHERE trade_date IS NOT NULL
