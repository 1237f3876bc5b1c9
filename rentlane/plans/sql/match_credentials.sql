-- Per sign-in attempt, the smallest customer whose e-mail (ignoring case) and password digest match.
SELECT a.attempt_id, min(c.customer_id) AS customer_id, min(c.customer_id) IS NOT NULL AS success
FROM signin_attempts a LEFT JOIN customers c
  ON lower(c.email) = lower(a.login) AND lower(c.password) = sha256(a.password)
GROUP BY a.attempt_id
