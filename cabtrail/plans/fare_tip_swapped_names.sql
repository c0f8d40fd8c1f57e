-- Raw trips with the fare and tip column names swapped, values unmoved.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount AS tip_amount, extra, mta_tax,
       tip_amount AS fare_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee, cbd_congestion_fee, source_file
FROM trip_records
