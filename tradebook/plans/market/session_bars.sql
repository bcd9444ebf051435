WITH grid AS (
    SELECT *, unnest(generate_series(trade_date + TIME '09:30:00', trade_date + TIME '15:59:00', INTERVAL 1 MINUTE)) AS bar_ts
    FROM (SELECT DISTINCT trade_date, symbol FROM mid_quotes)
)
SELECT g.*, q.mid, q.ts AS quote_ts
FROM grid g
ASOF LEFT JOIN ({{standing_quotes}}) q ON g.trade_date = q.trade_date AND g.symbol = q.symbol AND g.bar_ts >= q.ts
