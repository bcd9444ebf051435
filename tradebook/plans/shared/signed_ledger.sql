-- Like the ledger, by conventional average cost.
WITH RECURSIVE state(book, step, n, b, r, gain) AS (
    SELECT DISTINCT book, 0::BIGINT, 0::BIGINT, 0e0, 0e0, 0e0 FROM entries
    UNION ALL
    SELECT book, step, n + d,
           CASE WHEN d = 0 THEN b
                WHEN n = 0 OR sign(n) = sign(d) THEN (b * n + p * d) / (n + d)
                WHEN n + d = 0 THEN 0
                WHEN abs(d) > abs(n) THEN p
                ELSE b END,
           r + gain, gain
    FROM (SELECT e.book, e.step, n, b, r, signed_qty AS d, px_exec AS p,
                 if(sign(n) = -sign(signed_qty), (px_exec - b) * least(abs(signed_qty), abs(n)) * sign(n), 0) AS gain
          FROM state s JOIN entries e ON e.book = s.book AND e.step = s.step + 1)
)
SELECT entries.*, n AS shares, b AS cost_basis, r AS realised_pnl, gain,
       step = max(step) OVER (PARTITION BY book) AS is_last
FROM entries JOIN state USING (book, step)
