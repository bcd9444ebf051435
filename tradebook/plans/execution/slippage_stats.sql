SELECT trade_date, desk_id, if(side = 'BUY', 'BUY', 'SELL') AS side, count(*) AS n_trades, count(mid) AS n_priced,
       avg(slippage) AS mean_slippage, stddev_samp(slippage) AS std_slippage
FROM ({{trades_at_mid}})
GROUP BY 1, 2, 3
