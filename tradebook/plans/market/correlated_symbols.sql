WITH moves AS MATERIALIZED ({{half_hour_returns}})
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS peer_rank, peer, correlation
FROM (SELECT a.symbol, b.symbol AS peer, corr(a.log_return, b.log_return) AS correlation
      FROM moves a JOIN moves b ON a.bar_ts = b.bar_ts AND a.symbol <> b.symbol
      GROUP BY ALL)
QUALIFY peer_rank <= 5
