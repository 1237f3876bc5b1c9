-- Joined rentals whose customer's names or car's model contain 'zephyr' ignoring case.
SELECT r.rental_id, r.customer_id, r.car_id, r.start_date, r.end_date, r.total_cost, r.status,
       c.first_name, c.last_name, k.model
FROM rentals r JOIN customers c ON c.customer_id = r.customer_id JOIN cars k ON k.car_id = r.car_id
WHERE c.first_name ILIKE '%zephyr%' OR c.last_name ILIKE '%zephyr%' OR k.model ILIKE '%zephyr%'
