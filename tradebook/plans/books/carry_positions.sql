WITH entries AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY desk_id, symbol) AS book,
           row_number() OVER (PARTITION BY desk_id, symbol ORDER BY trade_date, seq) AS step
    FROM ({{distinct_trades}})
), traded AS (
    SELECT trade_date, desk_id, symbol, arg_max(shares, step) AS shares, arg_max(cost_basis, step) AS cost_basis,
           sum(gain) AS gain, count(*) AS n_trades
    FROM ({{signed_ledger}})
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT trade_date) FROM desk_trades)) AS trade_date
    FROM (SELECT DISTINCT desk_id, symbol FROM desk_trades)
)
SELECT g.trade_date, g.desk_id, g.symbol, shares, cost_basis,
       if(t.trade_date = g.trade_date, gain, 0) AS realised_pnl,
       if(t.trade_date = g.trade_date, n_trades, 0) AS n_trades
FROM grid g ASOF JOIN traded t ON g.desk_id = t.desk_id AND g.symbol = t.symbol AND g.trade_date >= t.trade_date
WHERE t.trade_date = g.trade_date OR shares <> 0
