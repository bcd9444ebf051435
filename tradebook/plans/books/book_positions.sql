SELECT trade_date, desk_id, symbol, shares, cost_basis, realised_pnl FROM ({{booked_trades}}) WHERE is_last
