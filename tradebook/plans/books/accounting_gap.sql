SELECT trade_date, desk_id, count(*) AS num_positions,
       sum(b.realised_pnl) AS realised_long_biased, sum(s.realised_pnl) AS realised_signed,
       sum(b.realised_pnl - s.realised_pnl) AS overstatement
FROM ({{book_positions}}) b JOIN ({{signed_positions}}) s USING (trade_date, desk_id, symbol)
GROUP BY ALL
