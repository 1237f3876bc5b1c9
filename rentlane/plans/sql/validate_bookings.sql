-- Booking requests: fields present, real yyyy-m-d dates, at least one day.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM rental_requests WHERE action = 'book'),
p AS (SELECT request_id, customer_id, car_id, start_date, end_date,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
      FROM r)
SELECT request_id,
       CASE WHEN customer_id IS NULL OR car_id IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'missing_fields'
            WHEN s IS NULL OR e IS NULL THEN 'invalid_date'
            WHEN e - s < 1 THEN 'invalid_range' ELSE 'ok' END AS outcome,
       s AS start, e AS "end", CAST(e - s AS INTEGER) AS days
FROM p
