SELECT segment, count(DISTINCT client_id) AS n_clients, count(seq) AS n_orders,
       count(seq) / nullif(count(DISTINCT client_id) * (SELECT count(DISTINCT trade_date) FROM client_orders), 0)
           AS mean_orders_per_day,
       avg(ln(CASE WHEN qty > 0 THEN qty END)) AS size_mu,
       stddev_samp(ln(CASE WHEN qty > 0 THEN qty END)) AS size_sigma
FROM client_accounts LEFT JOIN client_orders USING (client_id)
GROUP BY segment
