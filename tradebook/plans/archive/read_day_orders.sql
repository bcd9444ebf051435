SELECT book_id, run_no, trade_date, line_no, {{order_fields}}
FROM ({{json_lines}})
WHERE file_name = 'orders.jsonl' AND trade_date IS NOT NULL
