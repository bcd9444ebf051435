SELECT * EXCLUDE (slippage, received_at), min(seq) OVER versions AS first_seq, count(*) OVER versions AS n_versions
FROM client_orders
WHERE order_id IS NOT NULL
WINDOW versions AS (PARTITION BY order_id)
QUALIFY seq = max(seq) OVER versions
