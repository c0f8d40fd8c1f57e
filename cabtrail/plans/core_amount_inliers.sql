-- Raw trips inside the fences and minimums of fare, distance and total.
SELECT t.* FROM trip_records t,
  (SELECT * FROM core_amount_fences WHERE column_name = 'fare_amount') a,
  (SELECT * FROM core_amount_fences WHERE column_name = 'trip_distance') b,
  (SELECT * FROM core_amount_fences WHERE column_name = 'total_amount') c
WHERE t.fare_amount BETWEEN a.lo AND a.hi AND t.fare_amount >= a.min_bound
  AND t.trip_distance BETWEEN b.lo AND b.hi AND t.trip_distance >= b.min_bound
  AND t.total_amount BETWEEN c.lo AND c.hi AND t.total_amount >= c.min_bound
