-- Valid booking requests overlapping non-cancelled rentals of the same car (pairwise, for checking).
WITH q AS (
  SELECT request_id, car_id,
         CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS s, CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) AS e
  FROM (SELECT DISTINCT ON (request_id) * FROM rental_requests WHERE action = 'book')
  WHERE customer_id IS NOT NULL AND car_id IS NOT NULL
    AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')),
v AS (SELECT * FROM q WHERE s IS NOT NULL AND e IS NOT NULL AND e - s >= 1),
r AS (SELECT rental_id, car_id, start_date AS s, end_date AS e FROM rentals
      WHERE car_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
        AND end_date > start_date AND lower(status) IS DISTINCT FROM 'cancelled')
SELECT v.request_id, v.car_id, v.s AS start, v.e AS "end", count(*) AS conflicts, min(r.rental_id) AS first_conflict
FROM v JOIN r ON r.car_id = v.car_id AND r.s < v.e AND r.e > v.s
GROUP BY v.request_id, v.car_id, v.s, v.e
