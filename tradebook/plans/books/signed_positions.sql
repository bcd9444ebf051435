WITH entries AS MATERIALIZED ({{in_booking_order}} FROM ({{distinct_trades}}))
SELECT trade_date, desk_id, symbol, shares, cost_basis, realised_pnl FROM ({{signed_ledger}}) WHERE is_last
