-- Raw trips with no NULL or NaN in a required column.
SELECT * FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
