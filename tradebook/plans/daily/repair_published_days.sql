WITH desks AS (
    SELECT trade_date, desk_id, count(*) FILTER (is_order) AS n_orders, count(*) FILTER (NOT is_order) AS n_trades
    FROM (SELECT trade_date, desk_id, true AS is_order FROM client_orders
          UNION ALL
          SELECT trade_date, desk_id, false FROM ({{distinct_trades}}))
    GROUP BY ALL
)
SELECT trade_date, desk_id,
       trade_date IN (SELECT trade_date FROM desk_trades WHERE received_at::DATE > trade_date) AS rewritten,
       n_orders, n_trades, num_positions, cash, unreal_pnl, realised_pnl, total_pnl, gross_exposure, net_pnl
FROM desks JOIN ({{published_pnl}}) USING (trade_date, desk_id)
