-- Distinct customers of each first-rental month who rented in each month after it.
WITH r AS (SELECT DISTINCT customer_id, date_trunc('month', start_date) AS m
           FROM rentals WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM r GROUP BY customer_id),
n AS (SELECT c, count(*) AS size FROM f GROUP BY c)
SELECT strftime(f.c, '%Y-%m') AS cohort, CAST(datediff('month', f.c, r.m) AS INTEGER) AS months_later,
       count(*) AS renters, count(*) / any_value(n.size) AS share
FROM r JOIN f USING (customer_id) JOIN n ON n.c = f.c GROUP BY f.c, r.m
