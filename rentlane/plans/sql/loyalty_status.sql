-- Points, tier, next threshold and progress per customer.
WITH b AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, coalesce(p.points, 0) AS points
           FROM customers c LEFT JOIN customer_points p ON p.customer_id = c.customer_id)
SELECT customer_id, name, points,
       CASE WHEN points >= 1000 THEN 'Gold' WHEN points >= 500 THEN 'Silver' ELSE 'Bronze' END AS tier,
       CASE WHEN points < 500 THEN 500 ELSE 1000 END AS next_tier_points,
       CASE WHEN points < 1000 THEN points * 100.0 / (CASE WHEN points < 500 THEN 500 ELSE 1000 END) ELSE 100.0 END AS progress
FROM b
