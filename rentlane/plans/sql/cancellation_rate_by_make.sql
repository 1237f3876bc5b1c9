-- Rentals, cancellations and cancelled share per car make (trimmed, lower case).
SELECT lower(trim(k.make)) AS make_key, count(*) AS rentals,
       count(*) FILTER (WHERE lower(r.status) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(r.status) = 'cancelled') / count(*) AS cancel_rate
FROM rentals r JOIN cars k ON k.car_id = r.car_id GROUP BY 1
