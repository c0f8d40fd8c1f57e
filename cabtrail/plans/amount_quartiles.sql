-- Exact quartiles of six raw trip amounts over all rows.
WITH vals AS (
  UNPIVOT (SELECT fare_amount, trip_distance, total_amount, tip_amount, extra, tolls_amount FROM trip_records)
  ON fare_amount, trip_distance, total_amount, tip_amount, extra, tolls_amount INTO NAME column_name VALUE v
), ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM vals WHERE v IS NOT NULL AND NOT isnan(v)
)
SELECT column_name, max(CASE WHEN rn = ceil(0.25e0 * n) THEN v END) AS q1,
       max(CASE WHEN rn = ceil(0.75e0 * n) THEN v END) AS q3
FROM ranked GROUP BY column_name
