-- Rentals per status, case variants merged into the declared spelling.
SELECT CASE lower(status) WHEN 'ongoing' THEN 'Ongoing' WHEN 'completed' THEN 'Completed'
                          WHEN 'cancelled' THEN 'Cancelled' ELSE lower(status) END AS status,
       count(*) AS count
FROM rentals GROUP BY 1
