-- Most pairs of trips of a route with pickups within 300 seconds: half of each run of close pickups.
WITH t AS (
  SELECT DISTINCT VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID, DOLocationID
  FROM period_trips
  WHERE tpep_dropoff_datetime >= tpep_pickup_datetime AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND passenger_count IN (1, 2)
), gaps AS (
  SELECT *, CASE WHEN p - lag(p) OVER w <= INTERVAL 300 SECONDS THEN 0 ELSE 1 END AS apart
  FROM t WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY p, d, VendorID)
), runs AS (
  SELECT *, sum(apart) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY p, d, VendorID) AS run FROM gaps
), sizes AS (
  SELECT PULocationID, DOLocationID, run, count(*) AS n FROM runs GROUP BY ALL
)
SELECT PULocationID AS pickup_location, DOLocationID AS dropoff_location,
       CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sizes GROUP BY ALL
