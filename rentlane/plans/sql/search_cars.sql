-- Cars whose model or status contains 'avail' ignoring case.
SELECT car_id, model, make, year, registration_number, status, price_per_day FROM cars
WHERE model ILIKE '%avail%' OR status ILIKE '%avail%'
