-- Car add and update requests checked against the admin form rules.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM car_requests WHERE action IN ('add', 'update'))
SELECT request_id, action, list_sort(list_filter([
  CASE WHEN coalesce(year, '') = '' THEN 'missing:year' END,
  CASE WHEN coalesce(registration_number, '') = '' THEN 'missing:registration_number' END,
  CASE WHEN coalesce(price_per_day, '') = '' THEN 'missing:price_per_day' END,
  CASE WHEN coalesce(status, '') = '' THEN 'missing:status' END,
  CASE WHEN coalesce(regexp_replace(make, '^\s+|\s+$', '', 'g'), '') = ''
        AND coalesce(regexp_replace(model, '^\s+|\s+$', '', 'g'), '') = '' THEN 'no_name' END,
  CASE WHEN coalesce(year, '') <> '' AND NOT (regexp_full_match(year, '-?[0-9]{1,9}')
        AND TRY_CAST(year AS INTEGER) BETWEEN 1900 AND 2099) THEN 'year_range' END,
  CASE WHEN coalesce(price_per_day, '') <> '' AND (NOT regexp_full_match(price_per_day, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        OR coalesce(TRY_CAST(price_per_day AS DECIMAL(38,18)) < 0, false)
        OR length(regexp_extract(price_per_day, '\.([0-9]*)$', 1)) > 2) THEN 'price' END,
  CASE WHEN coalesce(status, '') <> '' AND status NOT IN ('Available', 'Rented', 'Under Maintenance') THEN 'status' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
