SELECT trade_date, desk_id, count(*) AS n_trades,
       sum(if(side = 'BUY', px_exec * qty_exec, 0)) AS bought,
       sum(if(side = 'BUY', 0, px_exec * qty_exec)) AS sold,
       sum(fee) AS fees, sum(cash_flow) AS cash, greatest(0, -min(balance)) AS peak_funding
FROM (SELECT *, sum(cash_flow) OVER (PARTITION BY trade_date, desk_id ORDER BY ts_exec) AS balance
      FROM ({{distinct_trades}}))
GROUP BY ALL
