SELECT *, lag(trade_date) OVER by_day AS prev_date, ln(open_mid / lag(close_mid) OVER by_day) AS overnight_return
FROM (SELECT trade_date, symbol, min(ts) AS open_ts, first(mid ORDER BY ts, seq) AS open_mid,
             max(ts) AS close_ts, last(mid ORDER BY ts, seq) AS close_mid
      FROM ({{usable_quotes}})
      GROUP BY ALL)
WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
