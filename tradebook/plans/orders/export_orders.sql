SELECT * EXCLUDE (slippage, received_at) FROM client_orders
