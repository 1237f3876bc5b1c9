-- One row per make ignoring case; any stored spelling.
SELECT lower(make) AS make_key, min(make) AS make FROM cars WHERE make IS NOT NULL GROUP BY lower(make)
