SELECT trade_date, desk_id, count(scenario_id) AS n_scenarios,
       first(scenario_id ORDER BY pnl, scenario_id) AS worst_scenario, min(pnl) AS worst_pnl,
       -(list(pnl ORDER BY pnl)[ceil(count(scenario_id) / 20)::BIGINT]) AS var_95
FROM (SELECT DISTINCT trade_date, desk_id FROM desk_trades)
LEFT JOIN ({{scenario_pnl}}) USING (trade_date, desk_id)
GROUP BY trade_date, desk_id
