WITH daily AS (
    SELECT desk_id, trade_date, coalesce(sum(signed_qty * (coalesce(mark, px_exec) - px_exec) - fee), 0) AS net_pnl
    FROM (SELECT desk_id, unnest((SELECT list(DISTINCT trade_date) FROM desk_trades)) AS trade_date
          FROM (SELECT DISTINCT desk_id FROM desk_trades))
    LEFT JOIN ({{distinct_trades}}) USING (desk_id, trade_date)
    LEFT JOIN ({{closing_marks}}) USING (trade_date, symbol)
    GROUP BY ALL
), curve AS (
    SELECT *, sum(net_pnl) OVER (PARTITION BY desk_id ORDER BY trade_date) AS cumulative_pnl FROM daily
), below_peak AS (
    SELECT *, greatest(0, max(cumulative_pnl) OVER (PARTITION BY desk_id ORDER BY trade_date)) - cumulative_pnl AS drawdown
    FROM curve
)
SELECT *, max(drawdown) OVER (PARTITION BY desk_id ORDER BY trade_date) AS max_drawdown FROM below_peak
