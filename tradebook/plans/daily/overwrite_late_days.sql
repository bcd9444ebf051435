SELECT trade_date,
       bool_or(received_at::DATE > trade_date) AS rewritten,
       count(*) AS n_trades,
       count(*) FILTER (is_last) AS n_positions,
       sum(realised_pnl) FILTER (is_last) AS realised_pnl
FROM ({{booked_trades}})
GROUP BY trade_date
