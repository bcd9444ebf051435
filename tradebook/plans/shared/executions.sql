-- Reads priced: normalised orders with their mark.
SELECT seq, trade_date,
       md5('trade|10:' || trade_date || '|' || length(seq::VARCHAR) || ':' || seq)::UUID::VARCHAR AS trade_id,
       order_id, desk_id, symbol, side, qty AS qty_exec,
       if(status = 'LIMIT', mark, mark * (1 + slippage)) AS px_exec,
       greatest(0.0025e0 * qty, 1e0) AS fee,
       ts_created AS ts_exec
FROM (SELECT *, {{fill_status}} AS status FROM priced)
WHERE status IN ('MARKET', 'LIMIT_AS_MARKET', 'LIMIT')
