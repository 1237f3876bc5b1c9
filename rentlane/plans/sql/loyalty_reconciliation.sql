-- Customers whose stored balance differs from the ledger sum, or whose tier does not follow the points.
WITH l AS (SELECT customer_id, coalesce(sum(points_earned), 0) AS ledger FROM reward_history
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
x AS (SELECT coalesce(p.customer_id, l.customer_id) AS customer_id, coalesce(p.points, 0) AS balance,
             coalesce(l.ledger, 0) AS ledger, p.tier, p.customer_id IS NOT NULL AS has_balance,
             CASE WHEN coalesce(p.points, 0) >= 1000 THEN 'Gold' WHEN coalesce(p.points, 0) >= 500 THEN 'Silver' ELSE 'Bronze' END AS want
      FROM customer_points p FULL OUTER JOIN l ON l.customer_id = p.customer_id)
SELECT customer_id, CAST(balance AS BIGINT) AS balance, CAST(ledger AS BIGINT) AS ledger, tier, has_balance FROM x
WHERE balance <> ledger OR (has_balance AND tier IS DISTINCT FROM want)
