SELECT * FROM (
    SELECT seq,
           unnest([
               CASE WHEN order_id IS NULL THEN 'MISSING_ORDER_ID' END,
               CASE WHEN client_id IS NULL THEN 'MISSING_CLIENT_ID' END,
               CASE WHEN symbol IS NULL THEN 'MISSING_SYMBOL' END,
               CASE WHEN side IS NULL THEN 'MISSING_SIDE' END,
               CASE WHEN order_type IS NULL THEN 'MISSING_ORDER_TYPE' END,
               CASE WHEN qty IS NULL THEN 'MISSING_QTY' END,
               CASE WHEN ts_created IS NULL THEN 'MISSING_TS_CREATED' END,
               CASE WHEN upper(side) NOT IN ('BUY', 'SELL') THEN 'BAD_SIDE' END,
               CASE WHEN upper(order_type) NOT IN ('MKT', 'LMT') THEN 'BAD_TYPE' END,
               CASE WHEN upper(order_type) = 'LMT' AND limit_px IS NULL THEN 'LMT_WITHOUT_LIMIT' END,
               CASE WHEN upper(order_type) = 'MKT' AND limit_px IS NOT NULL THEN 'MKT_WITH_LIMIT' END,
               CASE WHEN ts_created NOT BETWEEN trade_date + TIME '09:30:00' AND trade_date + TIME '16:00:00'
                    THEN 'OUTSIDE_SESSION' END,
               CASE WHEN order_id IS NOT NULL AND seq > first_seq THEN 'REPEATED_ORDER_ID' END
           ]) AS rule,
           trade_date, order_id
    FROM (SELECT *, min(seq) OVER (PARTITION BY order_id) AS first_seq FROM client_orders)
) WHERE rule IS NOT NULL
