-- Where each desk's live P&L series ends once both streams have.
SELECT trade_date, desk_id, {{valuation}}
FROM ({{booked_trades}}) LEFT JOIN ({{closing_marks}}) USING (trade_date, symbol)
WHERE is_last
GROUP BY trade_date, desk_id
