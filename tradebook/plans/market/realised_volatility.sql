SELECT trade_date, symbol, count(log_return) AS n_returns, stddev_samp(log_return) * sqrt(252 * 390) AS annual_vol
FROM ({{minute_returns}})
GROUP BY ALL
