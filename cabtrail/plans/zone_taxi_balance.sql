-- Departures, arrivals and running balance per location and hour; repeats of a trip count once.
WITH t AS (
  SELECT DISTINCT VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID, DOLocationID
  FROM period_trips
  WHERE tpep_dropoff_datetime >= tpep_pickup_datetime AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), e AS (
  SELECT PULocationID AS location_id, date_trunc('hour', p) AS hour_start, 1 AS dep, 0 AS arr FROM t
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', d), 0, 1 FROM t WHERE d < TIMESTAMP '2025-04-01 00:00:00'
), h AS (
  SELECT location_id, hour_start, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
  FROM e GROUP BY ALL
)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY location_id ORDER BY hour_start) AS BIGINT) AS balance FROM h
