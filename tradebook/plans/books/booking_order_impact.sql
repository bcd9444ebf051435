SELECT b.trade_date, b.desk_id, b.symbol, count(*) AS n_trades, count(*) FILTER (b.step <> t.step) AS n_moved,
       arg_max(b.cost_basis, b.step) AS basis_booked, arg_max(b.realised_pnl, b.step) AS realised_booked,
       arg_max(t.cost_basis, t.step) AS basis_timed, arg_max(t.realised_pnl, t.step) AS realised_timed
FROM ({{booked_trades}}) b JOIN ({{timed_trades}}) t USING (seq)
GROUP BY ALL
HAVING n_moved > 0
