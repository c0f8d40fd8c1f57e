-- In-period trips with fees summed (NULL as 0.0) and unused columns dropped.
SELECT VendorID AS driver_id, tpep_pickup_datetime AS start_time, tpep_dropoff_datetime AS end_time,
       passenger_count, trip_distance AS distance_miles, fare_amount AS fare, tip_amount AS tip, source_file,
       coalesce(extra, 0e0) + coalesce(mta_tax, 0e0) + coalesce(tolls_amount, 0e0)
         + coalesce(improvement_surcharge, 0e0) + coalesce(congestion_surcharge, 0e0)
         + coalesce(Airport_fee, 0e0) + coalesce(cbd_congestion_fee, 0e0) AS other_fees
FROM period_trips
