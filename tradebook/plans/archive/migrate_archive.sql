WITH records AS (
    SELECT book_id, run_no, folder_name, file_name, line_text,
           CASE WHEN file_name LIKE '%.jsonl' AND json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                THEN line_text END AS doc,
           string_split(first_value(line_text) OVER in_file, ',') AS names, string_split(line_text, ',') AS cells
    FROM ({{file_lines}})
    WHERE file_name IN ('orders.jsonl', 'trades.jsonl', 'positions.csv', 'pnl.csv')
    WINDOW in_file AS (PARTITION BY book_id, run_no, folder_name, file_name ORDER BY line_no)
    QUALIFY file_name LIKE '%.jsonl' OR row_number() OVER in_file > 1
), totals AS (
    SELECT book_id, run_no, folder_name,
           bool_and(if(file_name LIKE '%.csv', len(names) = len(cells), doc IS NOT NULL)) AS is_whole,
           sum(try_cast(doc ->> 'qty' AS BIGINT))
               FILTER (file_name = 'orders.jsonl' AND json_type(doc, 'qty') LIKE '%BIGINT') AS ordered_qty,
           sum(try_cast((doc -> 'px_exec')::VARCHAR AS DOUBLE) * try_cast(doc ->> 'qty_exec' AS BIGINT))
               FILTER (file_name = 'trades.jsonl' AND json_type(doc, 'qty_exec') LIKE '%BIGINT') AS traded_value,
           sum(try_cast(regexp_extract(cells[list_position(names, 'shares')], '^[+-]?\d+$') AS BIGINT))
               FILTER (file_name = 'positions.csv') AS net_shares,
           sum(try_cast(regexp_extract(cells[list_position(names, 'cash')], '^[-+.\deE]+$') AS DOUBLE))
               FILTER (file_name = 'pnl.csv') AS cash
    FROM records
    GROUP BY ALL
), folders AS (
    SELECT *, status = 'OK' AND coalesce(is_whole, true) AS is_sound
    FROM ({{audit_manifests}}) LEFT JOIN totals USING (book_id, run_no, folder_name)
), loaded AS (
    FROM folders WHERE is_sound QUALIFY run_no = max(run_no) OVER (PARTITION BY book_id, folder_name)
)
SELECT book_id, run_no, folder_name,
       CASE WHEN l.is_sound THEN 'LOADED' WHEN f.is_sound THEN 'SUPERSEDED' ELSE 'REJECTED' END AS outcome,
       coalesce(l.n_orders, 0) AS n_orders, coalesce(l.n_trades, 0) AS n_trades,
       coalesce(l.n_positions, 0) AS n_positions, coalesce(l.n_pnl, 0) AS n_pnl,
       coalesce(l.ordered_qty, 0)::BIGINT AS ordered_qty, coalesce(l.traded_value, 0) AS traded_value,
       coalesce(l.net_shares, 0)::BIGINT AS net_shares, coalesce(l.cash, 0) AS cash
FROM folders f LEFT JOIN loaded l USING (book_id, run_no, folder_name)
