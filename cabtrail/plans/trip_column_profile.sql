-- Rows, NULLs, NaNs (doubles) and negatives (numbers) per raw trip column.
SELECT 'VendorID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE VendorID IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, count(*) FILTER (WHERE VendorID < 0) AS negatives FROM trip_records
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, CAST(NULL AS BIGINT) AS negatives FROM trip_records
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, CAST(NULL AS BIGINT) AS negatives FROM trip_records
UNION ALL
SELECT 'passenger_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE passenger_count IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, count(*) FILTER (WHERE passenger_count < 0) AS negatives FROM trip_records
UNION ALL
SELECT 'trip_distance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trip_distance IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(trip_distance)) AS nans, count(*) FILTER (WHERE trip_distance < 0 AND NOT isnan(trip_distance)) AS negatives FROM trip_records
UNION ALL
SELECT 'RatecodeID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE RatecodeID IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, count(*) FILTER (WHERE RatecodeID < 0) AS negatives FROM trip_records
UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, CAST(NULL AS BIGINT) AS negatives FROM trip_records
UNION ALL
SELECT 'PULocationID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PULocationID IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, count(*) FILTER (WHERE PULocationID < 0) AS negatives FROM trip_records
UNION ALL
SELECT 'DOLocationID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DOLocationID IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, count(*) FILTER (WHERE DOLocationID < 0) AS negatives FROM trip_records
UNION ALL
SELECT 'payment_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_type IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, count(*) FILTER (WHERE payment_type < 0) AS negatives FROM trip_records
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fare_amount IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(fare_amount)) AS nans, count(*) FILTER (WHERE fare_amount < 0 AND NOT isnan(fare_amount)) AS negatives FROM trip_records
UNION ALL
SELECT 'extra' AS column_name, count(*) AS rows, count(*) FILTER (WHERE extra IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(extra)) AS nans, count(*) FILTER (WHERE extra < 0 AND NOT isnan(extra)) AS negatives FROM trip_records
UNION ALL
SELECT 'mta_tax' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mta_tax IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(mta_tax)) AS nans, count(*) FILTER (WHERE mta_tax < 0 AND NOT isnan(mta_tax)) AS negatives FROM trip_records
UNION ALL
SELECT 'tip_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tip_amount IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(tip_amount)) AS nans, count(*) FILTER (WHERE tip_amount < 0 AND NOT isnan(tip_amount)) AS negatives FROM trip_records
UNION ALL
SELECT 'tolls_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tolls_amount IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(tolls_amount)) AS nans, count(*) FILTER (WHERE tolls_amount < 0 AND NOT isnan(tolls_amount)) AS negatives FROM trip_records
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE improvement_surcharge IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(improvement_surcharge)) AS nans, count(*) FILTER (WHERE improvement_surcharge < 0 AND NOT isnan(improvement_surcharge)) AS negatives FROM trip_records
UNION ALL
SELECT 'total_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_amount IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(total_amount)) AS nans, count(*) FILTER (WHERE total_amount < 0 AND NOT isnan(total_amount)) AS negatives FROM trip_records
UNION ALL
SELECT 'congestion_surcharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE congestion_surcharge IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(congestion_surcharge)) AS nans, count(*) FILTER (WHERE congestion_surcharge < 0 AND NOT isnan(congestion_surcharge)) AS negatives FROM trip_records
UNION ALL
SELECT 'Airport_fee' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Airport_fee IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(Airport_fee)) AS nans, count(*) FILTER (WHERE Airport_fee < 0 AND NOT isnan(Airport_fee)) AS negatives FROM trip_records
UNION ALL
SELECT 'cbd_congestion_fee' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(cbd_congestion_fee)) AS nans, count(*) FILTER (WHERE cbd_congestion_fee < 0 AND NOT isnan(cbd_congestion_fee)) AS negatives FROM trip_records
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_file IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS nans, CAST(NULL AS BIGINT) AS negatives FROM trip_records
