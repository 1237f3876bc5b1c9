-- Stored rows breaking a declared NOT NULL, length or enumeration constraint.
WITH v AS (
  SELECT 'customers' AS table_name, customer_id AS row_id, [
    CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
    CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
    CASE WHEN email IS NULL THEN 'not_null:email' END,
    CASE WHEN password IS NULL THEN 'not_null:password' END,
    CASE WHEN length(first_name) > 50 THEN 'length:first_name' END,
    CASE WHEN length(last_name) > 50 THEN 'length:last_name' END,
    CASE WHEN length(email) > 100 THEN 'length:email' END,
    CASE WHEN length(password) > 255 THEN 'length:password' END,
    CASE WHEN length(phone) > 15 THEN 'length:phone' END,
    CASE WHEN length(address) > 255 THEN 'length:address' END] AS a FROM customers
  UNION ALL SELECT 'cars', car_id, [
    CASE WHEN length(model) > 50 THEN 'length:model' END,
    CASE WHEN length(make) > 50 THEN 'length:make' END,
    CASE WHEN length(registration_number) > 20 THEN 'length:registration_number' END,
    CASE WHEN status IS NOT NULL AND lower(status) NOT IN ('available', 'rented', 'under maintenance') THEN 'enum:status' END] FROM cars
  UNION ALL SELECT 'rentals', rental_id, [
    CASE WHEN status IS NOT NULL AND lower(status) NOT IN ('ongoing', 'completed', 'cancelled') THEN 'enum:status' END] FROM rentals
  UNION ALL SELECT 'payments', payment_id, [CASE WHEN length(payment_method) > 50 THEN 'length:payment_method' END] FROM payments
  UNION ALL SELECT 'customer_points', customer_id, [CASE WHEN length(tier) > 10 THEN 'length:tier' END] FROM customer_points
  UNION ALL SELECT 'reward_history', history_id, [CASE WHEN length(transaction_type) > 20 THEN 'length:transaction_type' END] FROM reward_history)
SELECT table_name, row_id, list_sort(list_filter(a, lambda x: x IS NOT NULL)) AS violations FROM v
WHERE len(list_filter(a, lambda x: x IS NOT NULL)) > 0
