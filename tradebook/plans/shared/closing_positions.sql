SELECT *
FROM (SELECT trade_date, desk_id, symbol, sum(signed_qty)::BIGINT AS shares FROM ({{distinct_trades}}) GROUP BY ALL)
LEFT JOIN ({{closing_marks}}) USING (trade_date, symbol)
