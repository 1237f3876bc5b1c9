-- Price of every booking request for a known car: days between parsed dates times the daily price.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM rental_requests WHERE action = 'book'),
p AS (SELECT request_id, car_id,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
      FROM r)
SELECT p.request_id, p.car_id, CAST(p.e - p.s AS INTEGER) AS days, c.price_per_day,
       CAST(c.price_per_day * (p.e - p.s) AS DECIMAL(21,2)) AS total_cost
FROM p JOIN cars c ON c.car_id = p.car_id
