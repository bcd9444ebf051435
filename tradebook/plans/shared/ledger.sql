-- Reads entries: trades with their book and their step in it. Gives each the state just after it.
WITH RECURSIVE state(book, step, n, b, r) AS (
    SELECT DISTINCT book, 0::BIGINT, 0::BIGINT, 0e0, 0e0 FROM entries
    UNION ALL
    SELECT e.book, e.step,
           if(side = 'BUY', n + qty_exec, n - qty_exec),
           CASE WHEN side = 'BUY' AND n + qty_exec <> 0 THEN (b * n + px_exec * qty_exec) / (n + qty_exec)
                WHEN side <> 'BUY' AND n = qty_exec THEN 0
                ELSE b END,
           if(side = 'BUY', r, r + (px_exec - b) * qty_exec)
    FROM state s JOIN entries e ON e.book = s.book AND e.step = s.step + 1
)
SELECT entries.*, n AS shares, b AS cost_basis, r AS realised_pnl,
       sum(if(side = 'BUY', -qty_exec, qty_exec) * px_exec - fee) OVER (PARTITION BY book ORDER BY step) AS cash,
       step = max(step) OVER (PARTITION BY book) AS is_last
FROM entries JOIN state USING (book, step)
