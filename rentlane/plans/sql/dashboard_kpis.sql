-- Headline figures: revenue over all rentals, ongoing rentals, available cars, fleet size.
SELECT CAST(coalesce((SELECT sum(total_cost) FROM rentals), 0) AS DECIMAL(20,2)) AS total_revenue,
       (SELECT count(*) FROM rentals WHERE lower(status) = 'ongoing') AS active_rentals,
       (SELECT count(*) FROM cars WHERE lower(status) = 'available') AS available_cars,
       (SELECT count(*) FROM cars) AS total_cars
