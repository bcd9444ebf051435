SELECT * FROM (
    SELECT sheet_id, ts, generate_subscripts(symbols, 1) AS column_no, ts::DATE AS trade_date,
           unnest(symbols) AS symbol, unnest(mids) AS mid
    FROM (SELECT DISTINCT ON (sheet_id, ts) * FROM price_sheets)
) WHERE symbol IS NOT NULL AND isfinite(mid) AND mid > 0
