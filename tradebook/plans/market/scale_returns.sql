SELECT *, 100 * exp(sum(coalesce(log_return, 0)) OVER (PARTITION BY scenario_id, symbol ORDER BY bar_no)) AS price
FROM (SELECT scenario_id, symbol, generate_subscripts(shocks, 1) AS bar_no,
             unnest(shocks) * 0.18e0 * sqrt(1 / (252 * 390)) AS log_return
      FROM stress_shocks)
