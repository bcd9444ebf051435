SELECT book_id, run_no, folder_name, trade_date, line_no,
       doc ->> 'trade_id' AS trade_id, doc ->> 'order_id' AS order_id, doc ->> 'desk_id' AS desk_id,
       doc ->> 'symbol' AS symbol, doc ->> 'side' AS side,
       CASE WHEN json_type(doc, 'qty_exec') LIKE '%BIGINT' THEN try_cast(doc ->> 'qty_exec' AS BIGINT) END AS qty_exec,
       try_cast((doc -> 'px_exec')::VARCHAR AS DOUBLE) AS px_exec,
       try_cast((doc -> 'fee')::VARCHAR AS DOUBLE) AS fee,
       CASE WHEN regexp_full_match(doc ->> 'ts_exec', {{time_pattern}})
            THEN try_cast(doc ->> 'ts_exec' AS TIMESTAMP) END AS ts_exec
FROM ({{json_lines}})
WHERE file_name = 'trades.jsonl'
