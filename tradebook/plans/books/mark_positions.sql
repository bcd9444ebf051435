SELECT trade_date, desk_id, symbol, shares, cost_basis, m.mark IS NOT NULL AS has_mark,
       coalesce(m.mark, cost_basis) AS mark,
       coalesce((m.mark - cost_basis) * shares, 0) AS unreal_pnl,
       abs(coalesce(m.mark, cost_basis) * shares) AS exposure
FROM ({{book_positions}}) LEFT JOIN ({{opening_marks}}) m USING (trade_date, symbol)
