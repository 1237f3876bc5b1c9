-- The benefits enabled for Silver and Gold customers.
WITH b AS (SELECT c.customer_id, coalesce(p.points, 0) AS points
           FROM customers c LEFT JOIN customer_points p ON p.customer_id = c.customer_id),
t AS (SELECT customer_id, CASE WHEN points >= 1000 THEN 'Gold' WHEN points >= 500 THEN 'Silver' ELSE 'Bronze' END AS tier FROM b)
SELECT customer_id, tier, 'bronze_benefits' AS benefit FROM t WHERE tier IN ('Silver', 'Gold')
UNION ALL SELECT customer_id, tier, 'silver_5_percent_off' FROM t WHERE tier IN ('Silver', 'Gold')
UNION ALL SELECT customer_id, tier, 'gold_10_percent_off_or_upgrade' FROM t WHERE tier = 'Gold'
