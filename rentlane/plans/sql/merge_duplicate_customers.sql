-- Groups of accounts with one trimmed, lower-case email: the account that stays, and the group's totals.
WITH k AS (SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers WHERE trim(email, ' ') <> ''),
g AS (SELECT k.*, min(customer_id) OVER (PARTITION BY email) AS kept, count(*) OVER (PARTITION BY email) AS n FROM k),
t AS (SELECT kept, any_value(email) AS email, count(*) - 1 AS merged,
             sum((SELECT count(*) FROM rentals r WHERE r.customer_id = g.customer_id)) AS rentals,
             sum(coalesce((SELECT sum(points) FROM customer_points p WHERE p.customer_id = g.customer_id), 0)) AS points
      FROM g WHERE n > 1 GROUP BY kept)
SELECT kept AS customer_id, email, merged, CAST(rentals AS BIGINT) AS rentals, CAST(points AS BIGINT) AS points,
       CASE WHEN points >= 1000 THEN 'Gold' WHEN points >= 500 THEN 'Silver' ELSE 'Bronze' END AS tier
FROM t
