SELECT trade_date, symbol, first(mid ORDER BY ts, seq) AS mark
FROM ({{usable_quotes}})
GROUP BY ALL
