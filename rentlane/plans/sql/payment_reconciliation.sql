-- Each rental's cost against its payments, plus payments whose rental is unknown or null.
WITH p AS (SELECT rental_id, sum(amount) AS paid, count(*) AS payments FROM payments GROUP BY rental_id)
SELECT r.rental_id, r.total_cost AS cost, CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid,
       coalesce(p.payments, 0) AS payments,
       CASE WHEN coalesce(p.payments, 0) = 0 THEN 'unpaid'
            WHEN r.total_cost IS NULL THEN 'unknown_cost'
            WHEN coalesce(p.paid, 0) = r.total_cost THEN 'balanced'
            WHEN coalesce(p.paid, 0) < r.total_cost THEN 'underpaid' ELSE 'overpaid' END AS state
FROM rentals r LEFT JOIN p ON p.rental_id = r.rental_id
UNION ALL
SELECT p.rental_id, NULL, CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)), p.payments, 'orphan'
FROM p WHERE p.rental_id IS NULL OR p.rental_id NOT IN (SELECT rental_id FROM rentals)
