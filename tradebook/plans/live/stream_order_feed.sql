SELECT * EXCLUDE (status)
FROM ({{ingest_order_feed}})
WHERE status = 'OK' AND order_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
