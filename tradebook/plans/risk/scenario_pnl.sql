SELECT trade_date, desk_id, scenario_id,
       coalesce(sum(shares * mark * (exp(0.18e0 * sqrt(1 / (252 * 390)) * list_sum(shocks)) - 1)), 0) AS pnl
FROM (SELECT *, unnest((SELECT list(DISTINCT scenario_id) FROM stress_shocks)) AS scenario_id FROM ({{closing_positions}}))
LEFT JOIN stress_shocks USING (scenario_id, symbol)
GROUP BY ALL
