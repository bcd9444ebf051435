SELECT trade_date, bar_ts, list(symbol ORDER BY symbol) AS symbols, list(mid ORDER BY symbol) AS mids
FROM ({{session_bars}})
GROUP BY ALL
