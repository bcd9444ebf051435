WITH entries AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY trade_date, desk_id, symbol) AS book,
           row_number() OVER (PARTITION BY trade_date, desk_id, symbol ORDER BY received_at::DATE, seq) AS step
    FROM ({{distinct_trades}})
)
SELECT trade_date, desk_id, symbol, shares, cost_basis, realised_pnl, step AS n_trades, received_at::DATE AS last_load
FROM ({{ledger}})
WHERE is_last
