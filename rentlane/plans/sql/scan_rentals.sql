-- Every stored rental as is.
SELECT rental_id, customer_id, car_id, start_date, end_date, total_cost, status FROM rentals
