WITH RECURSIVE kept(pass, desk_id, slippage) AS (
    SELECT 0, desk_id, slippage FROM ({{trades_at_mid}}) WHERE mid IS NOT NULL
    UNION ALL
    SELECT pass + 1, desk_id, slippage FROM kept
    WHERE pass < 20
    WINDOW desk AS (PARTITION BY desk_id)
    QUALIFY abs(slippage - avg(slippage) OVER desk) <= 3 * coalesce(stddev_samp(slippage) OVER desk, 0) + 1e-12
)
SELECT desk_id, count(*) FILTER (pass = 0) AS n_trades, count(*) FILTER (pass = 20) AS n_kept,
       avg(slippage) FILTER (pass = 20) AS mean_slippage, stddev_samp(slippage) FILTER (pass = 20) AS std_slippage
FROM kept
GROUP BY desk_id
