SELECT *, ln(mid / lag(mid) OVER (PARTITION BY trade_date, symbol ORDER BY bar_ts)) AS log_return
FROM ({{session_bars}})
