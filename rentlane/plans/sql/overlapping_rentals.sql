-- Non-cancelled rentals sharing a day with another on the same car (pairwise, for checking).
WITH r AS (SELECT rental_id, car_id, start_date AS s, end_date AS e FROM rentals
           WHERE car_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
             AND end_date > start_date AND lower(status) IS DISTINCT FROM 'cancelled')
SELECT a.rental_id, a.car_id, count(*) AS overlaps, min(b.rental_id) AS first_conflict
FROM r a JOIN r b ON a.car_id = b.car_id AND a.rental_id <> b.rental_id AND b.s < a.e AND b.e > a.s
GROUP BY a.rental_id, a.car_id
