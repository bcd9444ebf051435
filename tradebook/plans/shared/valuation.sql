-- Aggregates over positions with their cash and their mark, which may be null.
coalesce(sum(cash), 0) AS cash,
coalesce(sum((mark - cost_basis) * shares), 0) AS unreal_pnl,
coalesce(sum(realised_pnl), 0) AS realised_pnl,
coalesce(sum(cash + coalesce((mark - cost_basis) * shares, 0) + realised_pnl), 0) AS total_pnl,
coalesce(sum(abs(coalesce(mark, cost_basis) * shares)), 0) AS gross_exposure,
count(shares) AS num_positions,
coalesce(sum(cash + coalesce(mark, cost_basis) * shares), 0) AS net_pnl
