SELECT symbol, trade_date, ts, seq, mid
FROM ({{usable_quotes}})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, ts DESC, seq DESC) = 1
