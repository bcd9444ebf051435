CASE WHEN mark IS NULL THEN 'NO_PRICE'
     WHEN order_type = 'MKT' THEN 'MARKET'
     WHEN order_type <> 'LMT' THEN 'BAD_TYPE'
     WHEN limit_px IS NULL THEN 'LIMIT_AS_MARKET'
     WHEN isnan(limit_px) THEN 'NOT_MET'
     WHEN side = 'BUY' AND limit_px >= mark OR side = 'SELL' AND limit_px <= mark THEN 'LIMIT'
     ELSE 'NOT_MET' END
