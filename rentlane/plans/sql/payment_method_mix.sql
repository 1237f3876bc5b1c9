-- Payments and amount per payment month and trimmed lower-case method, with the method's share of the month.
WITH p AS (SELECT strftime(payment_date, '%Y-%m') AS month, lower(trim(payment_method)) AS method,
                  count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS amount
           FROM payments GROUP BY 1, 2)
SELECT month, method, payments, amount, payments / sum(payments) OVER (PARTITION BY month) AS share FROM p
