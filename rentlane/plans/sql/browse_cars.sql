-- Catalogue of make 'zentra' (ignoring case), available first, then price ascending (nulls first), then car id.
SELECT car_id, make, model, year, status, price_per_day,
       CAST(row_number() OVER (ORDER BY CASE WHEN lower(status) = 'available' THEN 0 ELSE 1 END,
                                        price_per_day ASC NULLS FIRST, car_id) AS INTEGER) AS position
FROM cars WHERE lower(make) = 'zentra'
