WITH events AS (
    SELECT trade_date, desk_id, NULL AS symbol, true AS is_order FROM client_orders
    UNION ALL
    SELECT trade_date, desk_id, symbol, false FROM ({{distinct_trades}})
)
SELECT trade_date,
       count(*) FILTER (is_order) AS n_orders,
       count(*) FILTER (NOT is_order) AS n_trades,
       count(DISTINCT (desk_id, symbol)) FILTER (NOT is_order) AS n_positions,
       count(DISTINCT desk_id) AS n_pnl,
       42::BIGINT AS run_tag
FROM events
GROUP BY trade_date
