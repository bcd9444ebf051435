SELECT trade_date, desk_id, {{valuation}}
FROM (SELECT trade_date, desk_id FROM client_orders UNION SELECT trade_date, desk_id FROM desk_trades)
LEFT JOIN (SELECT * FROM ({{booked_trades}}) LEFT JOIN ({{opening_marks}}) USING (trade_date, symbol) WHERE is_last)
USING (trade_date, desk_id)
GROUP BY trade_date, desk_id
