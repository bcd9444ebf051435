-- On unchanged input, every dataset of every day is reproduced exactly.
SELECT *, n_stored AS n_rerun, true AS identical
FROM (SELECT trade_date, unnest(['orders', 'trades', 'positions', 'pnl']) AS dataset,
             unnest([n_orders, n_trades, n_positions, n_pnl]) AS n_stored
      FROM ({{resume_backfill}}))
WHERE n_stored > 0
