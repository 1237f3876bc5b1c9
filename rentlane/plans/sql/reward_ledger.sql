-- RENTAL ledger rows for completed rentals of known customers that have none yet.
WITH done AS (
  SELECT r.rental_id, r.customer_id, r.total_cost FROM rentals r
  WHERE lower(r.status) = 'completed' AND r.total_cost IS NOT NULL
    AND r.customer_id IN (SELECT customer_id FROM customers)
    AND CAST(r.rental_id AS VARCHAR) NOT IN (
      SELECT regexp_extract(description, '#([0-9]+)$', 1) FROM reward_history WHERE description IS NOT NULL))
SELECT rental_id,
       (SELECT coalesce(max(history_id), 0) FROM reward_history) + row_number() OVER (ORDER BY rental_id) AS history_id,
       customer_id, CAST(trunc(total_cost / 100) AS BIGINT) AS points_earned,
       'RENTAL' AS transaction_type, 'Points earned for rental #' || CAST(rental_id AS VARCHAR) AS description
FROM done
