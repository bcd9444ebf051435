SELECT *, execution_pnl + market_pnl - fees AS net_pnl
FROM (SELECT trade_date, desk_id, count(*) AS n_trades,
             sum(signed_qty * (coalesce(mid, px_exec) - px_exec)) AS execution_pnl,
             sum(signed_qty * (coalesce(mark, px_exec) - coalesce(mid, px_exec))) AS market_pnl,
             sum(fee) AS fees
      FROM ({{trades_at_mid}}) LEFT JOIN ({{closing_marks}}) USING (trade_date, symbol)
      GROUP BY ALL)
