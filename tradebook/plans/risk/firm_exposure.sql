SELECT trade_date, symbol, count(*) FILTER (shares <> 0) AS n_desks,
       sum(greatest(shares, 0))::BIGINT AS long_shares, sum(greatest(-shares, 0))::BIGINT AS short_shares,
       mark * sum(abs(shares)) AS gross_exposure, mark * sum(shares) AS net_exposure
FROM ({{closing_positions}})
GROUP BY trade_date, symbol, mark
