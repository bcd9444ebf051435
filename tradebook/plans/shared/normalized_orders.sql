SELECT * REPLACE (
    coalesce(upper(side), 'BUY') AS side,
    coalesce(upper(order_type), 'MKT') AS order_type,
    coalesce(qty, 0) AS qty,
    coalesce(slippage, 0) AS slippage)
FROM client_orders
