-- Cars whose status is Available ignoring case.
SELECT car_id, make, model, year, price_per_day FROM cars WHERE lower(status) = 'available'
