-- The five most-rented known cars, ties to the lower car id.
SELECT * FROM (
  SELECT k.car_id, k.make || ' ' || k.model AS car, n.rental_count,
         CAST(row_number() OVER (ORDER BY n.rental_count DESC, k.car_id) AS INTEGER) AS rank
  FROM (SELECT car_id, count(*) AS rental_count FROM rentals WHERE car_id IS NOT NULL GROUP BY car_id) n
  JOIN cars k ON k.car_id = n.car_id)
WHERE rank <= 5
