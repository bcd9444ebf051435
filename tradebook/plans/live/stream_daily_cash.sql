SELECT trade_date, desk_id, count(*) AS n_trades, sum(cash_flow) AS cash FROM ({{distinct_trades}}) GROUP BY ALL
