WITH entries AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY book_id, run_no, folder_name, symbol) AS book,
           row_number() OVER (PARTITION BY book_id, run_no, folder_name, symbol ORDER BY line_no) AS step
    FROM ({{trade_lines}})
    WHERE symbol IS NOT NULL AND side IS NOT NULL AND qty_exec IS NOT NULL AND px_exec IS NOT NULL
), published AS (
    SELECT * FROM ({{position_lines}})
    WHERE symbol IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY book_id, run_no, folder_name, symbol)
), compared AS (
    SELECT book_id, run_no, folder_name, symbol,
           CASE WHEN p.line_no IS NULL THEN 'NOT_STORED'
                WHEN b.line_no IS NULL THEN 'NOT_TRADED'
                WHEN p.shares IS DISTINCT FROM b.shares THEN 'SHARES'
                WHEN (abs(p.cost_basis - b.cost_basis) <= 0.001 AND abs(p.realised_pnl - b.realised_pnl) <= 0.001)
                    IS NOT TRUE THEN 'AMOUNTS' END AS problem
    FROM (SELECT * FROM ({{ledger}}) WHERE is_last) b FULL JOIN published p USING (book_id, run_no, folder_name, symbol)
)
SELECT * FROM compared
SEMI JOIN (SELECT * FROM day_files WHERE file_name = 'trades.jsonl') USING (book_id, run_no, folder_name)
SEMI JOIN (SELECT * FROM day_files WHERE file_name = 'positions.csv') USING (book_id, run_no, folder_name)
WHERE problem IS NOT NULL
