-- Per delivery file: rows repeated exactly and the extra copies they add.
WITH g AS (
  SELECT source_file, count(*) AS copies FROM trip_records
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file
  HAVING count(*) > 1
)
SELECT source_file, count(*) AS repeated_rows, sum(copies - 1) AS extra_copies FROM g GROUP BY source_file
