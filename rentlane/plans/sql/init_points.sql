-- Balances plus a zero Bronze balance for every customer without one.
SELECT customer_id, points, tier, last_updated FROM customer_points
UNION ALL
SELECT customer_id, 0, 'Bronze', TIMESTAMP '2026-01-01 00:00:00' FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM customer_points)
