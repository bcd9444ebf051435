WITH priced AS ({{orders_at_mid}}),
entries AS MATERIALIZED ({{in_time_order}} FROM ({{executions}})),
positions AS (SELECT * FROM ({{ledger}}) JOIN ({{closing_marks}}) USING (trade_date, symbol) WHERE is_last)
SELECT * EXCLUDE (total_pnl, num_positions)
FROM (SELECT trade_date, desk_id, coalesce(sum(step), 0)::BIGINT AS n_trades, {{valuation}}
      FROM (SELECT DISTINCT trade_date, desk_id FROM client_orders)
      LEFT JOIN positions USING (trade_date, desk_id)
      GROUP BY trade_date, desk_id)
