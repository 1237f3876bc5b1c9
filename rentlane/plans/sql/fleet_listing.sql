-- Display label, year and registration text, whole price (half to even) and rentable flag per car.
SELECT car_id,
       CASE WHEN coalesce(make, '') <> '' AND coalesce(model, '') <> '' THEN make || ' ' || model
            WHEN coalesce(make, '') <> '' THEN make
            WHEN coalesce(model, '') <> '' THEN model
            ELSE 'Unknown Vehicle' END AS label,
       CASE WHEN year IS NULL OR year = 0 THEN 'N/A' ELSE CAST(year AS VARCHAR) END AS year_text,
       CASE WHEN coalesce(registration_number, '') = '' THEN 'N/A' ELSE registration_number END AS registration_text,
       CAST(round_even(price_per_day, 0) AS BIGINT) AS price_whole,
       coalesce(status = 'Available', false) AS rentable
FROM cars
