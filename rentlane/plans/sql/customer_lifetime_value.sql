-- Per customer: rentals, completed rentals, spend on completed ones, first and last start.
SELECT c.customer_id, count(r.rental_id) AS rentals,
       count(*) FILTER (WHERE lower(r.status) = 'completed') AS completed,
       CAST(coalesce(sum(r.total_cost) FILTER (WHERE lower(r.status) = 'completed'), 0) AS DECIMAL(20,2)) AS spend,
       min(r.start_date) AS first_start, max(r.start_date) AS last_start
FROM customers c LEFT JOIN rentals r ON r.customer_id = c.customer_id
GROUP BY c.customer_id
