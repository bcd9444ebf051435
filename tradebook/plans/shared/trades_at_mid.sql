SELECT t.*, q.mid,
       t.px_exec / q.mid - 1 AS slippage,
       if(t.side = 'BUY', 10000, -10000) * (t.px_exec / q.mid - 1) AS cost_bps
FROM ({{distinct_trades}}) t
ASOF LEFT JOIN ({{standing_quotes}}) q ON t.trade_date = q.trade_date AND t.symbol = q.symbol AND t.ts_exec >= q.ts
