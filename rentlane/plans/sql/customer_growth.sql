-- New customers per sign-up month, latest twelve months, null month last.
SELECT * FROM (
  SELECT month, new_customers, CAST(row_number() OVER (ORDER BY month DESC NULLS LAST) AS INTEGER) AS position
  FROM (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_customers FROM customers GROUP BY 1))
WHERE position <= 12
