SELECT o.trade_date,
       if(row_number() OVER (ORDER BY o.trade_date) <= count(*) OVER () // 2, 'FIRST', 'RESTART') AS completed_by,
       count(*) AS n_orders,
       count(t.seq) AS n_trades,
       count(DISTINCT (t.desk_id, t.symbol)) FILTER (t.seq IS NOT NULL) AS n_positions,
       count(DISTINCT o.desk_id) AS n_pnl
FROM client_orders o LEFT JOIN ({{fill_orders}}) t ON o.seq = t.seq
GROUP BY o.trade_date
