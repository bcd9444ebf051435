WITH ordered AS (
    SELECT * FROM ({{normalized_orders}}) QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
), matched AS (
    SELECT order_id, o.qty AS ordered_qty, coalesce(sum(qty_exec), 0)::BIGINT AS filled_qty, count(t.seq) AS n_trades,
           bool_or(t.trade_date <> o.trade_date OR t.desk_id <> o.desk_id OR t.side <> o.side
                   OR t.symbol IS DISTINCT FROM o.symbol) AS differs
    FROM ordered o FULL JOIN ({{distinct_trades}}) t USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN ordered_qty IS NULL THEN 'NO_ORDER'
            WHEN n_trades = 0 THEN 'NO_TRADE'
            WHEN differs THEN 'MISMATCH'
            WHEN filled_qty > ordered_qty THEN 'OVERFILLED'
            WHEN filled_qty < ordered_qty THEN 'UNDERFILLED'
            ELSE 'FILLED' END AS status,
       ordered_qty, filled_qty, n_trades
FROM matched
