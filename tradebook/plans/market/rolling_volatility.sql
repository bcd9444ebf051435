SELECT trade_date, symbol, bar_ts, sqrt(252 * 390 * avg(log_return * log_return) OVER half_hour) AS rolling_vol
FROM ({{minute_returns}})
WINDOW half_hour AS (PARTITION BY trade_date, symbol ORDER BY bar_ts ROWS 29 PRECEDING)
QUALIFY count(log_return) OVER half_hour = 30
