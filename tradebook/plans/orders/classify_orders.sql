SELECT seq, trade_date, order_id, symbol, side, order_type, qty, mark, {{fill_status}} AS fill_status
FROM ({{orders_at_open}})
