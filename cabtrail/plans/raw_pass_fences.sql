-- Fences of the raw cleaning pass over in-period rows with required values and filled fees.
WITH filled AS (
  SELECT * REPLACE (
    CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0e0 ELSE tip_amount END AS tip_amount,
    CASE WHEN extra IS NULL OR isnan(extra) THEN 0e0 ELSE extra END AS extra,
    CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 0e0 ELSE mta_tax END AS mta_tax,
    CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 0e0 ELSE tolls_amount END AS tolls_amount,
    CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 0e0 ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0e0 ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN Airport_fee IS NULL OR isnan(Airport_fee) THEN 0e0 ELSE Airport_fee END AS Airport_fee,
    CASE WHEN cbd_congestion_fee IS NULL OR isnan(cbd_congestion_fee) THEN 0e0 ELSE cbd_congestion_fee END AS cbd_congestion_fee
  ) FROM period_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), vals AS (
  UNPIVOT (SELECT fare_amount, trip_distance, extra, tip_amount, mta_tax, tolls_amount,
                  improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
           FROM filled)
  ON fare_amount, trip_distance, extra, tip_amount, mta_tax, tolls_amount,
     improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
  INTO NAME column_name VALUE v
), ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM vals WHERE v IS NOT NULL AND NOT isnan(v)
), q AS (
  SELECT column_name, max(CASE WHEN rn = ceil(0.25e0 * n) THEN v END) AS q1,
         max(CASE WHEN rn = ceil(0.75e0 * n) THEN v END) AS q3
  FROM ranked GROUP BY column_name
)
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper,
       CASE column_name WHEN 'fare_amount' THEN 2.5e0 WHEN 'trip_distance' THEN 1e-1 ELSE 0e0 END AS min_bound
FROM q
