SELECT o.*, if(o.ts_created IS NULL, NULL, q.mid) AS mark, if(o.ts_created IS NULL, NULL, q.ts) AS quote_ts
FROM ({{normalized_orders}}) o
ASOF LEFT JOIN ({{standing_quotes}}) q ON o.trade_date = q.trade_date AND o.symbol = q.symbol AND o.ts_created >= q.ts
