SELECT dimension, bucket, count(*) AS n_orders,
       count(*) / (SELECT count(*) FROM client_orders) AS order_share,
       avg((side = 'BUY')::INT) AS buy_share,
       avg((order_type = 'MKT')::INT) AS market_share
FROM (SELECT side, order_type, unnest(['SYMBOL', 'DESK', 'MINUTE']) AS dimension,
             unnest([symbol, desk_id, (hour(ts_created) * 60 + minute(ts_created) - 570)::VARCHAR]) AS bucket
      FROM ({{normalized_orders}}))
GROUP BY dimension, bucket
