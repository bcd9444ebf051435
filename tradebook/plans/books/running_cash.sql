SELECT seq, trade_date, desk_id, trade_id, cash_flow,
       sum(cash_flow) OVER (PARTITION BY trade_date, desk_id ORDER BY seq) AS cash
FROM ({{distinct_trades}})
