-- Per make, the three cars that earned most from rentals not cancelled.
SELECT * FROM (
  SELECT make_key, car_id, earned,
         CAST(row_number() OVER (PARTITION BY make_key ORDER BY earned DESC, car_id) AS INTEGER) AS rank
  FROM (SELECT k.car_id, lower(trim(k.make)) AS make_key,
               CAST(coalesce(sum(r.total_cost) FILTER (WHERE lower(r.status) IS DISTINCT FROM 'cancelled'), 0) AS DECIMAL(20,2)) AS earned
        FROM cars k LEFT JOIN rentals r ON r.car_id = k.car_id GROUP BY k.car_id, lower(trim(k.make))))
WHERE rank <= 3
