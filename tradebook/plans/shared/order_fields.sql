-- The typed fields of doc, a JSON order.
doc ->> 'order_id' AS order_id, doc ->> 'client_id' AS client_id, doc ->> 'desk_id' AS desk_id,
doc ->> 'symbol' AS symbol, doc ->> 'side' AS side, doc ->> 'order_type' AS order_type,
CASE WHEN json_type(doc, 'qty') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'qty' AS BIGINT) END AS qty,
CASE WHEN json_type(doc, 'limit_px') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN try_cast(doc ->> 'limit_px' AS DOUBLE) END AS limit_px,
CASE WHEN regexp_full_match(doc ->> 'ts_created', {{time_pattern}})
     THEN try_cast(doc ->> 'ts_created' AS TIMESTAMP) END AS ts_created
