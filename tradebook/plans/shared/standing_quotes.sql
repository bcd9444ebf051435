-- One usable quote per moment: the last to arrive.
SELECT trade_date, symbol, ts, arg_max(mid, seq) AS mid
FROM ({{usable_quotes}})
GROUP BY ALL
