WITH grid AS (
    SELECT *, unnest(generate_series(trade_date + TIME '09:30:00', trade_date + TIME '16:00:00', INTERVAL 30 MINUTE)) AS bar_ts
    FROM (SELECT symbol, unnest((SELECT list(DISTINCT trade_date) FROM mid_quotes)) AS trade_date
          FROM (SELECT DISTINCT symbol FROM mid_quotes))
), moves AS (
    SELECT g.symbol, bar_ts,
           coalesce(ln(mid / lag(mid) OVER (PARTITION BY g.trade_date, g.symbol ORDER BY bar_ts)), 0) AS log_return
    FROM grid g
    ASOF LEFT JOIN ({{standing_quotes}}) q ON g.trade_date = q.trade_date AND g.symbol = q.symbol AND g.bar_ts >= q.ts
)
SELECT * FROM moves
WHERE bar_ts::TIME > TIME '09:30:00'
QUALIFY min(log_return) OVER (PARTITION BY symbol) < max(log_return) OVER (PARTITION BY symbol)
