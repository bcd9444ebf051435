SELECT * EXCLUDE (folder_name) FROM ({{trade_lines}}) WHERE trade_date IS NOT NULL
