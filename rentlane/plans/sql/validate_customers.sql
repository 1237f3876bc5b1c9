-- Registration and edit requests checked against the sign-up form rules.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM customer_requests WHERE action IN ('register', 'update'))
SELECT request_id, action, list_sort(list_filter([
  CASE WHEN coalesce(first_name, '') = '' THEN 'missing:first_name' END,
  CASE WHEN coalesce(last_name, '') = '' THEN 'missing:last_name' END,
  CASE WHEN coalesce(email, '') = '' THEN 'missing:email' END,
  CASE WHEN coalesce(phone, '') = '' THEN 'missing:phone' END,
  CASE WHEN coalesce(address, '') = '' THEN 'missing:address' END,
  CASE WHEN action = 'register' AND coalesce(password, '') = '' THEN 'missing:password' END,
  CASE WHEN coalesce(email, '') <> '' AND NOT regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN 'email_format' END,
  CASE WHEN coalesce(phone, '') <> '' AND length(regexp_replace(phone, '[^0-9]', '', 'g')) <> 10 THEN 'phone_format' END,
  CASE WHEN coalesce(password, '') <> '' AND (length(password) < 6 OR NOT regexp_matches(password, '[A-Z]')
       OR NOT regexp_matches(password, '[a-z]') OR NOT regexp_matches(password, '[0-9]')
       OR NOT regexp_matches(password, '[!@#$%^&*]')) THEN 'password_rule' END], lambda x: x IS NOT NULL)) AS violations
FROM r
