-- Values of car and booking requests that do not fit the columns of cars and rentals.
WITH c AS (SELECT DISTINCT ON (request_id) * FROM car_requests WHERE action IN ('add', 'update')),
r AS (SELECT DISTINCT ON (request_id) * FROM rental_requests WHERE action = 'book'),
v AS (
  SELECT 'cars' AS table_name, request_id AS row_id, 'year' AS column_name, year AS value,
         regexp_full_match(year, '[+-]?[0-9]+') AND try_cast(year AS INTEGER) IS NOT NULL AS fits FROM c
  UNION ALL SELECT 'cars', request_id, 'price_per_day', price_per_day,
         regexp_full_match(price_per_day, '[+-]?[0-9]+(\.[0-9]+)?')
         AND coalesce(abs(round(try_cast(price_per_day AS DECIMAL(38, 6)), 2)) <= 99999999.99, false) FROM c
  UNION ALL SELECT 'cars', request_id, 'status', status, lower(status) IN ('available', 'rented', 'under maintenance') FROM c
  UNION ALL SELECT 'cars', request_id, 'model', model, length(model) <= 50 FROM c
  UNION ALL SELECT 'cars', request_id, 'make', make, length(make) <= 50 FROM c
  UNION ALL SELECT 'cars', request_id, 'registration_number', registration_number, length(registration_number) <= 20 FROM c
  UNION ALL SELECT 'rentals', request_id, 'start_date', start_date,
         regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL FROM r
  UNION ALL SELECT 'rentals', request_id, 'end_date', end_date,
         regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL FROM r)
SELECT table_name, row_id, column_name, value FROM v WHERE value IS NOT NULL AND NOT fits
