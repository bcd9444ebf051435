SELECT DISTINCT *,
       if(side = 'BUY', qty_exec, -qty_exec) AS signed_qty,
       if(side = 'BUY', -qty_exec, qty_exec) * px_exec - fee AS cash_flow
FROM desk_trades
