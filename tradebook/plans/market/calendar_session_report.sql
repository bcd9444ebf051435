WITH bars AS (
    SELECT *, if(dayname(trade_date) = 'Friday', 210, 390)::BIGINT AS session_minutes,
           (trade_date, symbol, bar_ts) IN (SELECT (trade_date, symbol, date_trunc('minute', ts)) FROM ({{usable_quotes}}))
               AS is_covered
    FROM ({{minute_returns}})
    WHERE date_diff('minute', trade_date + TIME '09:30:00', bar_ts) < session_minutes
), windows AS (
    SELECT *, if(count(log_return) OVER half_hour = 30, avg(log_return * log_return) OVER half_hour, NULL) AS mean_square,
           count(*) FILTER (is_covered) OVER (PARTITION BY trade_date, symbol ORDER BY bar_ts) AS gap_no
    FROM bars
    WINDOW half_hour AS (PARTITION BY trade_date, symbol ORDER BY bar_ts ROWS 29 PRECEDING)
)
SELECT trade_date, symbol, session_minutes, count(log_return) AS n_returns,
       stddev_samp(log_return) * sqrt(252 * session_minutes) AS annual_vol,
       sqrt(252 * session_minutes * max(mean_square)) AS peak_rolling_vol,
       count(*) FILTER (is_covered) AS covered_minutes, max(gap) AS longest_gap
FROM (SELECT *, count(*) FILTER (NOT is_covered) OVER (PARTITION BY trade_date, symbol, gap_no) AS gap FROM windows)
GROUP BY trade_date, symbol, session_minutes
