-- Days of 2025 each car spent on rentals not cancelled, and that share of 365.
SELECT k.car_id, CAST(coalesce(sum(greatest(0, least(r.end_date, DATE '2026-01-01') - greatest(r.start_date, DATE '2025-01-01'))), 0) AS BIGINT) AS rented_days,
       coalesce(sum(greatest(0, least(r.end_date, DATE '2026-01-01') - greatest(r.start_date, DATE '2025-01-01'))), 0) / 365.0 AS utilization
FROM cars k LEFT JOIN rentals r ON r.car_id = k.car_id AND lower(r.status) IS DISTINCT FROM 'cancelled'
     AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL
GROUP BY k.car_id
