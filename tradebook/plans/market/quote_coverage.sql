WITH quotes AS (
    SELECT DISTINCT *, coalesce(isfinite(mid) AND mid > 0, false) AS usable,
           date_diff('minute', trade_date + TIME '09:30:00', date_trunc('minute', ts)) AS session_minute
    FROM mid_quotes
), days AS (
    SELECT trade_date, symbol, count(seq) AS n_quotes, count(*) FILTER (NOT usable) AS n_unusable,
           list_sort(list_concat([-1, 390], list(DISTINCT session_minute)
                                            FILTER (usable AND session_minute BETWEEN 0 AND 389))) AS fence
    FROM (SELECT symbol, unnest((SELECT list(DISTINCT trade_date) FROM mid_quotes)) AS trade_date
          FROM (SELECT DISTINCT symbol FROM mid_quotes))
    LEFT JOIN quotes USING (trade_date, symbol)
    GROUP BY trade_date, symbol
)
SELECT * EXCLUDE (fence), len(fence) - 2 AS covered_minutes,
       list_max(list_transform(range(1, len(fence)), lambda i: fence[i + 1] - fence[i] - 1)) AS longest_gap
FROM days
