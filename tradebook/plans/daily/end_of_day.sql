WITH priced AS ({{orders_at_open}}),
entries AS MATERIALIZED ({{in_booking_order}} FROM ({{executions}})),
positions AS (SELECT * FROM ({{ledger}}) JOIN ({{opening_marks}}) USING (trade_date, symbol) WHERE is_last)
SELECT trade_date, desk_id, {{valuation}}
FROM (SELECT DISTINCT trade_date, desk_id FROM client_orders)
LEFT JOIN positions USING (trade_date, desk_id)
GROUP BY trade_date, desk_id
