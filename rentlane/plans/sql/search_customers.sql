-- Customers whose first name, last name or email contains 'ka' ignoring case.
SELECT customer_id, first_name, last_name, email, phone, address FROM customers
WHERE first_name ILIKE '%ka%' OR last_name ILIKE '%ka%' OR email ILIKE '%ka%'
