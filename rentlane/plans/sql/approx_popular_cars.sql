-- Cars named by at least one percent of the distinct booking requests that name a car.
WITH r AS (SELECT DISTINCT ON (request_id) car_id FROM rental_requests WHERE action = 'book' AND car_id IS NOT NULL),
c AS (SELECT car_id, count(*) AS count_estimate FROM r GROUP BY car_id)
SELECT car_id, count_estimate FROM c WHERE count_estimate >= 0.01 * (SELECT count(*) FROM r)
