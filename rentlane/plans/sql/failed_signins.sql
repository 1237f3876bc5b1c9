-- Per trimmed lower-case login: attempts, failures and latest failure, where some failed.
WITH m AS (
  SELECT a.attempt_id, a.ts, lower(trim(a.login)) AS login_key,
         bool_or(c.customer_id IS NOT NULL) AS success
  FROM signin_attempts a LEFT JOIN customers c
    ON lower(c.email) = lower(a.login) AND lower(c.password) = sha256(a.password)
  GROUP BY a.attempt_id, a.ts, a.login)
SELECT login_key, count(*) AS attempts, count(*) FILTER (WHERE NOT success) AS failures,
       max(ts) FILTER (WHERE NOT success) AS last_failure,
       coalesce(login_key IN (SELECT lower(trim(email)) FROM customers WHERE email IS NOT NULL), false) AS known
FROM m GROUP BY login_key HAVING count(*) FILTER (WHERE NOT success) > 0
