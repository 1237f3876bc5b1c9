-- Customers per tier; no balance counts as Bronze.
SELECT CASE WHEN coalesce(p.points, 0) >= 1000 THEN 'Gold' WHEN coalesce(p.points, 0) >= 500 THEN 'Silver' ELSE 'Bronze' END AS tier,
       count(*) AS customers
FROM customers c LEFT JOIN customer_points p ON p.customer_id = c.customer_id GROUP BY 1
