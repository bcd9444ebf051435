SELECT desk_id, date_trunc('minute', ts_created) AS minute_start, count(*) AS n_orders,
       count(*) FILTER (side = 'BUY') AS n_buys, count(*) FILTER (order_type = 'MKT') AS n_market,
       sum(qty)::BIGINT AS total_qty
FROM ({{normalized_orders}})
WHERE ts_created IS NOT NULL
GROUP BY ALL
