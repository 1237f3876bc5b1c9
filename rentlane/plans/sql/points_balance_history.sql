-- Running balance and tier after every ledger row, per customer.
WITH r AS (
  SELECT history_id, customer_id, coalesce(points_earned, 0) AS p,
         sum(coalesce(points_earned, 0)) OVER (PARTITION BY customer_id ORDER BY created_at ASC NULLS FIRST, history_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_after
  FROM reward_history WHERE customer_id IS NOT NULL)
SELECT history_id, customer_id, CAST(balance_after AS BIGINT) AS balance_after,
       CASE WHEN balance_after >= 1000 THEN 'Gold' WHEN balance_after >= 500 THEN 'Silver' ELSE 'Bronze' END AS tier_after,
       (CASE WHEN balance_after >= 1000 THEN 'Gold' WHEN balance_after >= 500 THEN 'Silver' ELSE 'Bronze' END) <>
       (CASE WHEN balance_after - p >= 1000 THEN 'Gold' WHEN balance_after - p >= 500 THEN 'Silver' ELSE 'Bronze' END) AS changed
FROM r
