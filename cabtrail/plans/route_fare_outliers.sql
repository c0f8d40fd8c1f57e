-- Trips whose fare lies outside the interquartile fences of their own route, by exact quartiles.
WITH t AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount
  FROM period_trips
  WHERE fare_amount >= 2.5e0 AND NOT isnan(fare_amount) AND trip_distance >= 1e-1 AND NOT isnan(trip_distance)
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY fare_amount) AS rn,
         count(*) OVER (PARTITION BY PULocationID, DOLocationID) AS n
  FROM t
), q AS (
  SELECT PULocationID, DOLocationID, any_value(n) AS route_trips,
         max(CASE WHEN rn = ceil(0.25e0 * n) THEN fare_amount END) AS q1,
         max(CASE WHEN rn = ceil(0.75e0 * n) THEN fare_amount END) AS q3
  FROM ranked GROUP BY PULocationID, DOLocationID
), f AS (
  SELECT PULocationID, DOLocationID, route_trips,
         q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper
  FROM q
)
SELECT t.*, f.lower, f.upper, f.route_trips
FROM t JOIN f USING (PULocationID, DOLocationID)
WHERE t.fare_amount < f.lower OR t.fare_amount > f.upper
