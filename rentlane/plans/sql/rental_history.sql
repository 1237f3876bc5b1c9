-- Every joined rental, numbered by rental id descending.
SELECT r.rental_id, r.customer_id, r.car_id, r.start_date, r.end_date, r.total_cost, r.status,
       c.first_name, c.last_name, k.make, k.model,
       row_number() OVER (ORDER BY r.rental_id DESC) AS position
FROM rentals r JOIN customers c ON c.customer_id = r.customer_id JOIN cars k ON k.car_id = r.car_id
