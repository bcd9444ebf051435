WITH held AS (
    SELECT *, sum(signed_qty) OVER booking::BIGINT AS shares,
           lead(seq) OVER booking AS next_seq, lead(ts_exec) OVER booking AS next_ts
    FROM ({{distinct_trades}})
    WINDOW booking AS (PARTITION BY trade_date, desk_id, symbol ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (shares >= 0) OVER (PARTITION BY trade_date, desk_id, symbol ORDER BY seq) AS spell FROM held
)
SELECT trade_date, desk_id, symbol, min(seq) AS start_seq, first(ts_exec ORDER BY seq) AS start_ts,
       count(*) AS n_trades, min(shares) AS deepest_shares,
       last(next_seq ORDER BY seq) AS cover_seq, last(next_ts ORDER BY seq) AS cover_ts
FROM numbered
WHERE shares < 0
GROUP BY trade_date, desk_id, symbol, spell
