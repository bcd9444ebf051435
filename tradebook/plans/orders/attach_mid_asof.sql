SELECT seq, trade_date, order_id, symbol, ts_created, quote_ts, mark AS mid FROM ({{orders_at_mid}})
