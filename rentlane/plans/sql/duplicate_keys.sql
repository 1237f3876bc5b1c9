-- Key values held by two or more rows; e-mail and registration compared in lower case.
WITH k AS (
  SELECT 'cars' AS t, 'car_id' AS c, CAST(car_id AS VARCHAR) AS v FROM cars
  UNION ALL SELECT 'customers', 'customer_id', CAST(customer_id AS VARCHAR) FROM customers
  UNION ALL SELECT 'rentals', 'rental_id', CAST(rental_id AS VARCHAR) FROM rentals
  UNION ALL SELECT 'payments', 'payment_id', CAST(payment_id AS VARCHAR) FROM payments
  UNION ALL SELECT 'customer_points', 'customer_id', CAST(customer_id AS VARCHAR) FROM customer_points
  UNION ALL SELECT 'reward_history', 'history_id', CAST(history_id AS VARCHAR) FROM reward_history
  UNION ALL SELECT 'customers', 'email', lower(email) FROM customers
  UNION ALL SELECT 'cars', 'registration_number', lower(registration_number) FROM cars)
SELECT t AS table_name, c AS column_name, v AS key_value, count(*) AS occurrences
FROM k WHERE v IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
