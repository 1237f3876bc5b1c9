-- Each customer's ten latest ledger rows.
SELECT * FROM (
  SELECT customer_id, history_id, points_earned, transaction_type, description, created_at,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, history_id DESC) AS INTEGER) AS position
  FROM reward_history WHERE customer_id IS NOT NULL)
WHERE position <= 10
