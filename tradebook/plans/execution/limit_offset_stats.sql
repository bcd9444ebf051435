SELECT desk_id, side, count(*) AS n_orders,
       count(*) FILTER (if(side = 'BUY', limit_px >= mark, limit_px <= mark)) AS n_marketable,
       avg(reach) AS mean_offset, stddev_samp(reach) AS std_offset
FROM (SELECT *, if(side = 'BUY', 1, -1) * (limit_px / mark - 1) AS reach FROM ({{orders_at_open}}))
WHERE order_type = 'LMT' AND side IN ('BUY', 'SELL') AND isfinite(limit_px) AND mark IS NOT NULL
GROUP BY ALL
