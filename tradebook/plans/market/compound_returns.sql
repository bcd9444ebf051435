WITH standing AS (
    SELECT DISTINCT ON (trade_date, symbol, ts) *, min(ts) OVER (PARTITION BY trade_date, symbol) AS first_ts
    FROM bar_returns ORDER BY seq DESC
)
SELECT trade_date, symbol, ts,
       100 * exp(sum(if(ts > first_ts AND isfinite(log_return), log_return, 0))
                 OVER (PARTITION BY trade_date, symbol ORDER BY ts)) AS price
FROM standing
