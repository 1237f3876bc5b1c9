-- Payment details of booking requests by method, with card expiry as MM/YY.
WITH r AS (SELECT DISTINCT ON (request_id) *, regexp_replace(expiry, '[^0-9]', '', 'g') AS d
           FROM rental_requests WHERE action = 'book')
SELECT request_id, list_sort(list_filter([
  CASE WHEN payment_method IS NULL OR payment_method NOT IN ('card', 'upi', 'cash') THEN 'method' END,
  CASE WHEN payment_method = 'card' AND NOT coalesce(regexp_full_match(cardholder, '[\pL ]+'), false) THEN 'holder' END,
  CASE WHEN payment_method = 'card' AND (coalesce(length(d), 0) < 2
       OR NOT coalesce(TRY_CAST(substr(d, 1, 2) AS INTEGER) BETWEEN 1 AND 12, false)) THEN 'expiry_month' END,
  CASE WHEN payment_method = 'upi' AND NOT coalesce(contains(upi_id, '@'), false) THEN 'upi' END
  ], lambda x: x IS NOT NULL)) AS violations,
  CASE WHEN payment_method = 'card' THEN
    CASE WHEN length(substr(d, 1, 4)) >= 3 THEN substr(d, 1, 2) || '/' || substr(d, 3, 2) ELSE substr(d, 1, 4) END
  END AS expiry_norm
FROM r
