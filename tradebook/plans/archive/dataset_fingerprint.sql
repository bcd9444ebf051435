SELECT book_id, run_no, folder_name, file_name, len(filled) AS n_lines,
       sha256(coalesce(array_to_string(filled, chr(10)), '')) AS digest,
       filled = first(filled) OVER (PARTITION BY book_id, folder_name, file_name ORDER BY run_no) AS same_as_first
FROM (SELECT *, list_sort(list_filter(lines, lambda line: line <> '')) AS filled FROM ({{dated_files}}))
WHERE file_name IN ('orders.jsonl', 'trades.jsonl', 'positions.csv', 'pnl.csv')
