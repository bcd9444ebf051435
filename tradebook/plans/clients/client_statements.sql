SELECT t.trade_date, client_id, segment, count(*) AS n_trades,
       sum(if(t.side = 'BUY', qty_exec, 0))::BIGINT AS shares_bought,
       sum(if(t.side = 'BUY', 0, qty_exec))::BIGINT AS shares_sold,
       sum(fee) AS fees, sum(cash_flow) AS net_cash
FROM ({{distinct_trades}}) t
LEFT JOIN ({{upsert_orders}}) USING (order_id)
LEFT JOIN client_accounts USING (client_id)
GROUP BY ALL
