-- Every row of the four datasets, by the columns that identify it, with the figures that can be restated.
SELECT trade_date, 'orders' AS dataset, seq, NULL AS desk_id, NULL AS symbol, []::DOUBLE[] AS figures FROM client_orders
UNION ALL
SELECT DISTINCT trade_date, 'trades', seq, NULL, NULL, [] FROM desk_trades
UNION ALL
SELECT trade_date, 'positions', NULL, desk_id, symbol, [shares, cost_basis, realised_pnl] FROM ({{book_positions}})
UNION ALL
SELECT trade_date, 'pnl', NULL, desk_id, NULL,
       [cash, unreal_pnl, realised_pnl, total_pnl, gross_exposure, num_positions, net_pnl]
FROM ({{published_pnl}})
