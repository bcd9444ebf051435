WITH later AS (
    SELECT *, ts_exec + to_minutes(horizon_minutes) AS due
    FROM (SELECT *, unnest([1, 5, 30])::BIGINT AS horizon_minutes FROM ({{distinct_trades}}))
    WHERE qty_exec > 0 AND px_exec > 0
)
SELECT t.trade_date, desk_id, horizon_minutes, count(*) AS n_trades, sum(px_exec * qty_exec) AS notional,
       10000 * sum(signed_qty * (mid - px_exec)) / sum(px_exec * qty_exec) AS markout_bps
FROM later t ASOF JOIN ({{standing_quotes}}) q ON t.trade_date = q.trade_date AND t.symbol = q.symbol AND t.due >= q.ts
GROUP BY ALL
