SELECT book_id, run_no, folder_name, trade_date, line_no,
       cells[list_position(names, 'symbol')] AS symbol,
       try_cast(regexp_extract(cells[list_position(names, 'shares')], '^[+-]?\d+$') AS BIGINT) AS shares,
       try_cast(cells[list_position(names, 'cost_basis')] AS DOUBLE) AS cost_basis,
       try_cast(cells[list_position(names, 'realised_pnl')] AS DOUBLE) AS realised_pnl
FROM ({{csv_lines}})
WHERE file_name = 'positions.csv'
