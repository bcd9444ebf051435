SELECT trade_date, desk_id, {{valuation}}
FROM ({{booked_trades}}) LEFT JOIN ({{opening_marks}}) USING (trade_date, symbol)
WHERE is_last
GROUP BY trade_date, desk_id
