-- Revenue per start month, latest twelve months with rentals, null month last.
SELECT * FROM (
  SELECT month, revenue, CAST(row_number() OVER (ORDER BY month DESC NULLS LAST) AS INTEGER) AS position
  FROM (SELECT strftime(start_date, '%Y-%m') AS month, CAST(sum(total_cost) AS DECIMAL(20,2)) AS revenue
        FROM rentals GROUP BY 1))
WHERE position <= 12
