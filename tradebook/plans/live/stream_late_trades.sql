SELECT seq, trade_date, desk_id, trade_id, ts_exec,
       max(least(ts_exec, received_at))
           OVER (PARTITION BY desk_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
FROM ({{distinct_trades}})
QUALIFY least(ts_exec, received_at) < high_water - INTERVAL 15 MINUTE
