-- Exact quartile fences of fare, distance and total over all raw trips.
WITH vals AS (
  UNPIVOT (SELECT fare_amount, trip_distance, total_amount FROM trip_records)
  ON fare_amount, trip_distance, total_amount INTO NAME column_name VALUE v
), ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM vals WHERE v IS NOT NULL AND NOT isnan(v)
), q AS (
  SELECT column_name, max(CASE WHEN rn = ceil(0.25e0 * n) THEN v END) AS q1,
         max(CASE WHEN rn = ceil(0.75e0 * n) THEN v END) AS q3
  FROM ranked GROUP BY column_name
)
SELECT column_name, q1, q3, q1 - 1.5e0 * (q3 - q1) AS lo, q3 + 1.5e0 * (q3 - q1) AS hi,
       CASE column_name WHEN 'fare_amount' THEN 2.5e0 WHEN 'trip_distance' THEN 1e-1 ELSE 0e0 END AS min_bound
FROM q
