SELECT client_id, segment, mean_orders_per_day AS orders_per_day, size_mu, size_sigma
FROM client_accounts LEFT JOIN segment_params USING (segment)
