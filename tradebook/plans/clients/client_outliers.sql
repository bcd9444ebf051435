SELECT trade_date, client_id, segment, n_orders,
       CASE WHEN mean_orders_per_day > 0 THEN (n_orders - mean_orders_per_day) / sqrt(mean_orders_per_day) END AS count_z,
       CASE WHEN size_sigma > 0 THEN (mean_size - size_mu) * sqrt(n_sized) / size_sigma END AS size_z
FROM (SELECT trade_date, client_id, count(*) AS n_orders, count(*) FILTER (qty > 0) AS n_sized,
             avg(ln(CASE WHEN qty > 0 THEN qty END)) AS mean_size
      FROM client_orders GROUP BY ALL)
JOIN client_accounts USING (client_id)
JOIN segment_params USING (segment)
WHERE count_z > 4 OR abs(size_z) > 4
