WITH resting AS (
    SELECT * FROM ({{orders_at_mid}})
    WHERE order_type = 'LMT' AND isfinite(limit_px)
      AND (side = 'BUY' AND mark > limit_px OR side = 'SELL' AND mark < limit_px)
)
SELECT seq, order_id, side, limit_px, min(q.ts) AS fill_ts, arg_min(q.mid, q.ts) AS fill_px
FROM resting o
LEFT JOIN ({{standing_quotes}}) q
    ON o.trade_date = q.trade_date AND o.symbol = q.symbol AND q.ts > o.ts_created
   AND if(side = 'BUY', q.mid <= limit_px, q.mid >= limit_px)
GROUP BY ALL
