-- Duration, calendar parts and speed of every in-period trip.
WITH t AS (
  SELECT tpep_pickup_datetime AS start_time, tpep_dropoff_datetime AS end_time, trip_distance AS distance_miles,
         (floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60e0
           AS trip_duration_min
  FROM period_trips
)
SELECT start_time, end_time, distance_miles, trip_duration_min,
       CAST(hour(start_time) AS INTEGER) AS hour_of_day, CAST(isodow(start_time) AS INTEGER) AS day_of_week,
       CAST(start_time AS DATE) AS date, CAST(month(start_time) AS INTEGER) AS month,
       CASE WHEN trip_duration_min > 0 THEN distance_miles / (trip_duration_min / 60e0) END AS speed_mph
FROM t
