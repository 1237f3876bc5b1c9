-- Each customer's active and past rentals with the car, numbered per section.
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, c.phone, r.rental_id,
       CASE WHEN lower(r.status) = 'ongoing' THEN 'active' ELSE 'past' END AS section,
       k.make, k.model, k.registration_number, r.start_date, r.end_date, r.total_cost, r.status,
       CAST(row_number() OVER (PARTITION BY c.customer_id, CASE WHEN lower(r.status) = 'ongoing' THEN 'active' ELSE 'past' END
                               ORDER BY r.start_date DESC NULLS LAST, r.rental_id DESC) AS INTEGER) AS position
FROM rentals r JOIN customers c ON c.customer_id = r.customer_id JOIN cars k ON k.car_id = r.car_id
WHERE r.status IS NOT NULL
