-- Raw trips breaking a minimum, or a fence (strictly) where the range is
-- positive, or holding NULL where the range is zero.  NaN is above all.
SELECT t.* FROM trip_records t,
  (SELECT * FROM core_amount_fences WHERE column_name = 'fare_amount') a,
  (SELECT * FROM core_amount_fences WHERE column_name = 'trip_distance') b,
  (SELECT * FROM core_amount_fences WHERE column_name = 'total_amount') c
WHERE coalesce(t.fare_amount < a.min_bound
        OR CASE WHEN a.q3 > a.q1 THEN t.fare_amount < a.lo OR t.fare_amount > a.hi ELSE t.fare_amount IS NULL END, false)
   OR coalesce(t.trip_distance < b.min_bound
        OR CASE WHEN b.q3 > b.q1 THEN t.trip_distance < b.lo OR t.trip_distance > b.hi ELSE t.trip_distance IS NULL END, false)
   OR coalesce(t.total_amount < c.min_bound
        OR CASE WHEN c.q3 > c.q1 THEN t.total_amount < c.lo OR t.total_amount > c.hi ELSE t.total_amount IS NULL END, false)
