-- Registration requests numbered above the largest customer id in (ts, request_id) order.
SELECT request_id, (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY ts, request_id) AS new_id
FROM (SELECT DISTINCT ON (request_id) * FROM customer_requests WHERE action = 'register')
