WITH documents AS (
    SELECT seq,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS doc,
           CASE WHEN regexp_full_match(batch_date, '\d{4}-\d\d-\d\d') THEN try_cast(batch_date AS DATE) END AS trade_date
    FROM order_feed
), parsed AS (
    SELECT *, {{order_fields}}
    FROM documents
), judged AS (
    SELECT seq,
           CASE WHEN doc IS NULL THEN 'BAD_JSON'
                WHEN trade_date IS NULL THEN 'BAD_DATE'
                WHEN qty IS NULL AND (doc ->> 'qty') IS NOT NULL THEN 'BAD_NUMBER'
                WHEN limit_px IS NULL AND (doc ->> 'limit_px') IS NOT NULL THEN 'BAD_NUMBER'
                WHEN ts_created IS NULL AND (doc ->> 'ts_created') IS NOT NULL THEN 'BAD_TIME'
                ELSE 'OK' END AS status
    FROM parsed
)
SELECT judged.*, parsed.* EXCLUDE (seq, doc)
FROM judged LEFT JOIN parsed ON judged.seq = parsed.seq AND status = 'OK'
