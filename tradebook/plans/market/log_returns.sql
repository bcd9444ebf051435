SELECT *, ln(mid / lag(mid) OVER (PARTITION BY trade_date, symbol ORDER BY ts)) AS log_return
FROM ({{standing_quotes}})
