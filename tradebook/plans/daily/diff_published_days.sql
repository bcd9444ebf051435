WITH order_log AS (FROM client_orders), trade_log AS (FROM desk_trades),
first_edition AS (
    WITH client_orders AS (FROM order_log WHERE received_at::DATE <= trade_date),
         desk_trades AS (FROM trade_log WHERE received_at::DATE <= trade_date)
    FROM ({{published_rows}})
), second_edition AS (
    WITH client_orders AS (FROM order_log QUALIFY order_id IS NULL OR seq = max(seq) OVER (PARTITION BY order_id))
    FROM ({{published_rows}})
), matched AS (
    SELECT trade_date, dataset, seq, desk_id, symbol,
           any_value(figures) FILTER (is_first) AS earlier, any_value(figures) FILTER (NOT is_first) AS later
    FROM (SELECT *, true AS is_first FROM first_edition UNION ALL SELECT *, false FROM second_edition)
    GROUP BY ALL
)
SELECT trade_date, dataset, seq, desk_id, symbol,
       CASE WHEN earlier IS NULL THEN 'ADDED' WHEN later IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change
FROM matched
WHERE earlier IS NULL OR later IS NULL
   OR list_max(list_transform(list_zip(earlier, later), lambda pair: abs(pair[1] - pair[2]))) > 0.001
