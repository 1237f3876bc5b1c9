-- Rows whose non-null foreign key matches no parent row.
SELECT 'rentals.customer_id' AS fk, rental_id AS row_id, customer_id AS missing_id FROM rentals
 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'rentals.car_id', rental_id, car_id FROM rentals
 WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM cars)
UNION ALL SELECT 'payments.rental_id', payment_id, rental_id FROM payments
 WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals)
UNION ALL SELECT 'customer_points.customer_id', customer_id, customer_id FROM customer_points
 WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'reward_history.customer_id', history_id, customer_id FROM reward_history
 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
