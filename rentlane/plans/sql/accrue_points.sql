-- Balances with ledger points credited since 2025-10-01 added, tier and time refreshed.
WITH b AS (SELECT customer_id, sum(points_earned) AS add, max(created_at) AS at FROM reward_history
           WHERE customer_id IS NOT NULL AND points_earned IS NOT NULL AND created_at >= TIMESTAMP '2025-10-01 00:00:00'
           GROUP BY customer_id)
SELECT coalesce(p.customer_id, b.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN p.points ELSE coalesce(p.points, 0) + b.add END AS points,
       CASE WHEN b.customer_id IS NULL THEN p.tier
            WHEN coalesce(p.points, 0) + b.add >= 1000 THEN 'Gold'
            WHEN coalesce(p.points, 0) + b.add >= 500 THEN 'Silver' ELSE 'Bronze' END AS tier,
       CASE WHEN b.customer_id IS NULL THEN p.last_updated ELSE b.at END AS last_updated
FROM customer_points p FULL OUTER JOIN b ON b.customer_id = p.customer_id
