SELECT * FROM ({{normalized_orders}}) LEFT JOIN ({{opening_marks}}) USING (trade_date, symbol)
