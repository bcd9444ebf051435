SELECT seq, trade_date, desk_id, trade_id, qty_exec, fee,
       greatest(0.0025e0 * qty_exec, 1) AS scheduled_fee, fee - scheduled_fee AS overcharge
FROM ({{distinct_trades}})
WHERE abs(overcharge) > 0.006e0
