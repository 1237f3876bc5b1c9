-- The five joined rentals with the highest rental ids.
SELECT * FROM (
  SELECT r.rental_id, r.start_date AS date, c.first_name || ' ' || c.last_name AS customer,
         k.make || ' ' || k.model AS car, r.status AS action,
         CAST(row_number() OVER (ORDER BY r.rental_id DESC) AS INTEGER) AS position
  FROM rentals r JOIN customers c ON c.customer_id = r.customer_id JOIN cars k ON k.car_id = r.car_id)
WHERE position <= 5
