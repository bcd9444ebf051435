SELECT trade_date, n_orders, n_trades,
       coalesce(sum(realised_pnl), 0) AS realised_pnl,
       coalesce(sum(unreal_pnl), 0) AS unreal_pnl,
       coalesce(sum(cash), 0) AS cash
FROM ({{publish_days}}) LEFT JOIN ({{desk_snapshot}}) USING (trade_date)
GROUP BY trade_date, n_orders, n_trades
