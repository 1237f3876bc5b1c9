-- Distinct renting customers and rentals per start month.
SELECT strftime(start_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS renters, count(*) AS rentals
FROM rentals WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1
