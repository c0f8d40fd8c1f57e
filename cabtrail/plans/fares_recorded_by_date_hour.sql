-- Non-NULL fares per pickup date (rows) and hour (columns); NULL where a pair has no rows.
WITH c AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h, fare_amount
  FROM period_trips
), g AS (
  SELECT date, h, count(fare_amount) AS n FROM c GROUP BY date, h
)
PIVOT g ON h IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23)
USING first(n) GROUP BY date
