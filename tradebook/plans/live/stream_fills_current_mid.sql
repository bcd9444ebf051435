WITH priced AS ({{orders_at_mid}})
SELECT * EXCLUDE (trade_id) FROM ({{executions}})
