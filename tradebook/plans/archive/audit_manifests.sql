WITH folders AS (
    SELECT book_id, run_no, folder_name, trade_date,
           bool_or(file_name = 'meta.json') AS has_manifest,
           max(file_text) FILTER (file_name = 'meta.json' AND json_valid(file_text)) AS manifest,
           max(n_lines) FILTER (file_name = 'orders.jsonl') AS n_orders,
           max(n_lines) FILTER (file_name = 'trades.jsonl') AS n_trades,
           max(greatest(n_lines - 1, 0)) FILTER (file_name = 'positions.csv') AS n_positions,
           max(greatest(n_lines - 1, 0)) FILTER (file_name = 'pnl.csv') AS n_pnl
    FROM (SELECT *, len(list_filter(lines, lambda line: line <> '')) AS n_lines FROM ({{dated_files}}))
    GROUP BY ALL
), compared AS (
    SELECT *, [n_orders, n_trades, n_positions, n_pnl] AS counted,
           list_transform(json_extract(manifest, ['$.rows.orders', '$.rows.trades', '$.rows.positions', '$.rows.pnl']),
                          lambda n: CASE WHEN json_type(n) LIKE '%BIGINT' THEN try_cast(n AS BIGINT) END) AS stated
    FROM folders
)
SELECT book_id, run_no, folder_name,
       CASE WHEN trade_date IS NULL THEN 'BAD_NAME'
            WHEN NOT has_manifest THEN 'NO_MANIFEST'
            WHEN (manifest ->> 'trade_date') IS DISTINCT FROM folder_name OR list_count(stated) < 4 THEN 'BAD_MANIFEST'
            WHEN list_count(counted) < 4 THEN 'MISSING_FILE'
            WHEN counted <> stated THEN 'COUNT_MISMATCH'
            ELSE 'OK' END AS status,
       n_orders, n_trades, n_positions, n_pnl
FROM compared
