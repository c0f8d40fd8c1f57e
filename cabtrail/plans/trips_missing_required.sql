-- Raw trips with NULL (NaN does not count) in a required column.
SELECT * FROM trip_records
WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
   OR fare_amount IS NULL OR total_amount IS NULL OR passenger_count IS NULL
   OR PULocationID IS NULL OR DOLocationID IS NULL
