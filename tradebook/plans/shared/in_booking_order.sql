SELECT *, dense_rank() OVER (ORDER BY trade_date, desk_id, symbol) AS book,
       row_number() OVER (PARTITION BY trade_date, desk_id, symbol ORDER BY seq) AS step
