-- Rentals, revenue of rentals not cancelled, and cancellations per make and start month.
SELECT lower(trim(k.make)) AS make_key, strftime(r.start_date, '%Y-%m') AS month, count(*) AS rentals,
       CAST(coalesce(sum(r.total_cost) FILTER (WHERE lower(r.status) IS DISTINCT FROM 'cancelled'), 0) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE lower(r.status) = 'cancelled') AS cancelled
FROM rentals r JOIN cars k ON k.car_id = r.car_id GROUP BY 1, 2
