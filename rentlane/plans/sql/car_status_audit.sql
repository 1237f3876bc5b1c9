-- Cars whose status flag disagrees with their ongoing rentals.
SELECT * FROM (
  SELECT k.car_id, k.status, coalesce(o.open, 0) AS open,
         CASE WHEN coalesce(o.open, 0) >= 2 THEN 'several_ongoing'
              WHEN lower(k.status) = 'rented' AND coalesce(o.open, 0) = 0 THEN 'rented_without_rental'
              WHEN lower(k.status) IS DISTINCT FROM 'rented' AND coalesce(o.open, 0) >= 1 THEN 'ongoing_rental_on_free_car'
         END AS issue
  FROM cars k LEFT JOIN (SELECT car_id, count(*) AS open FROM rentals WHERE lower(status) = 'ongoing' GROUP BY car_id) o
       ON o.car_id = k.car_id)
WHERE issue IS NOT NULL
