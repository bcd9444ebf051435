SELECT trade_date, desk_id,
       row_number() OVER (PARTITION BY trade_date, desk_id ORDER BY exposure DESC, symbol) AS exposure_rank,
       symbol, shares, exposure, exposure / sum(exposure) OVER (PARTITION BY trade_date, desk_id) AS exposure_share
FROM (SELECT *, abs(mark * shares) AS exposure FROM ({{closing_positions}}) WHERE shares <> 0 AND mark IS NOT NULL)
QUALIFY exposure_rank <= 10
