SELECT seq, trade_date, order_id, desk_id, symbol, qty,
       CASE WHEN symbol IS NULL THEN 'NO_SYMBOL'
            WHEN symbol NOT IN (SELECT symbol FROM mid_quotes) THEN 'UNKNOWN_SYMBOL'
            WHEN NOT EXISTS (SELECT 1 FROM mid_quotes q WHERE q.symbol = o.symbol AND q.trade_date = o.trade_date)
                THEN 'NO_QUOTES'
            ELSE 'NO_USABLE_MID' END AS reason
FROM client_orders o ANTI JOIN ({{opening_marks}}) USING (trade_date, symbol)
