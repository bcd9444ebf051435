SELECT seq, order_id, symbol, side, order_type, coalesce(mark, 100) AS reference_px,
       CASE WHEN order_type = 'LMT' THEN reference_px * if(side = 'BUY', 1 + 0.001e0, 1 - 0.001e0) END AS pegged_px
FROM ({{orders_at_open}})
