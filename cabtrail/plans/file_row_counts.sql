SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
                          AND tpep_pickup_datetime < TIMESTAMP '2025-04-01 00:00:00') AS in_period,
       count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
                          AND tpep_pickup_datetime < TIMESTAMP '2025-04-01 00:00:00'
                          AND (tpep_dropoff_datetime IS NULL OR trip_distance IS NULL OR isnan(trip_distance)
                               OR fare_amount IS NULL OR isnan(fare_amount) OR total_amount IS NULL
                               OR isnan(total_amount) OR passenger_count IS NULL OR PULocationID IS NULL
                               OR DOLocationID IS NULL)) AS missing_required
FROM trip_records GROUP BY source_file
