WITH fitted AS (
    SELECT *, regr_intercept(cost_bps, ln(qty_exec)) OVER desk AS a, regr_slope(cost_bps, ln(qty_exec)) OVER desk AS b,
           count(*) OVER desk >= 3 AND min(qty_exec) OVER desk < max(qty_exec) OVER desk AS determined
    FROM ({{trades_at_mid}})
    WHERE mid IS NOT NULL AND qty_exec > 0
    WINDOW desk AS (PARTITION BY desk_id)
)
SELECT desk_id, count(*) AS n_trades, max(a) FILTER (determined) AS intercept, max(b) FILTER (determined) AS size_slope,
       sqrt(avg(pow(cost_bps - a - b * ln(qty_exec), 2)) FILTER (determined)) AS rmse
FROM fitted
GROUP BY desk_id
