WITH grid AS (
    SELECT *, unnest(generate_series(trade_date + TIME '10:00:00', trade_date + TIME '16:00:00', INTERVAL 30 MINUTE)) AS as_of
    FROM (SELECT DISTINCT trade_date, desk_id, symbol FROM desk_trades)
), states AS (
    SELECT * FROM ({{timed_trades}}) QUALIFY step = max(step) OVER (PARTITION BY book, ts_exec)
), positions AS (
    SELECT g.*, shares, cost_basis, realised_pnl, cash, q.mid AS mark
    FROM grid g
    ASOF LEFT JOIN states s
        ON g.trade_date = s.trade_date AND g.desk_id = s.desk_id AND g.symbol = s.symbol AND g.as_of >= s.ts_exec
    ASOF LEFT JOIN ({{standing_quotes}}) q ON g.trade_date = q.trade_date AND g.symbol = q.symbol AND g.as_of >= q.ts
)
SELECT * EXCLUDE (total_pnl, num_positions)
FROM (SELECT trade_date, desk_id, as_of, {{valuation}} FROM positions GROUP BY trade_date, desk_id, as_of)
