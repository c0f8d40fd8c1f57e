-- Raw trips under the standard names, positions and values kept.
SELECT VendorID AS driver_id, tpep_pickup_datetime AS start_time, tpep_dropoff_datetime AS end_time,
       passenger_count, trip_distance AS distance_miles, RatecodeID AS rate_code_id,
       store_and_fwd_flag AS stored_forwarded, PULocationID AS pickup_location, DOLocationID AS dropoff_location,
       payment_type, fare_amount AS fare, extra AS extra_fees, mta_tax, tip_amount AS tip,
       tolls_amount AS tolls, improvement_surcharge AS improvement_fee, total_amount AS total_paid,
       congestion_surcharge AS congestion_fee, Airport_fee AS airport_fee, cbd_congestion_fee AS cbd_fee,
       source_file
FROM trip_records
