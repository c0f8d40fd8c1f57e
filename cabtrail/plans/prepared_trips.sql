-- Kept, enriched trips: clean_trips, zones, time features, weather, fees,
-- model features, then the derived pass with exact quartiles.
WITH zoned AS (
  SELECT r.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
         dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
  FROM clean_trips r
  LEFT JOIN taxi_zones pz ON r.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON r.DOLocationID = dz.LocationID
  WHERE pz.Borough IS NOT NULL AND pz.Borough NOT IN ('Unknown', 'N/A', 'EWR')
    AND dz.Borough IS NOT NULL AND dz.Borough NOT IN ('Unknown', 'N/A', 'EWR')
), timed AS (
  SELECT *,
         (floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60e0
           AS trip_duration_min,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
         CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
         CAST(tpep_pickup_datetime AS DATE) AS date,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
  FROM zoned
), weathered AS (
  SELECT tm.*, w.temperature, w.precipitation, w.windspeed
  FROM timed tm LEFT JOIN weather_lookup w ON tm.date = w.date AND tm.hour_of_day = w.hour_of_day
), featured AS (
  SELECT hour_of_day, date, VendorID AS driver_id, tpep_pickup_datetime AS start_time,
         tpep_dropoff_datetime AS end_time, passenger_count, trip_distance AS distance_miles,
         fare_amount AS fare, tip_amount AS tip,
         pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone, dropoff_service_zone,
         trip_duration_min, day_of_week, month,
         CASE WHEN trip_duration_min > 0 THEN trip_distance / (trip_duration_min / 60e0) END AS speed_mph,
         temperature AS raw_temperature, precipitation AS raw_precipitation, windspeed AS raw_windspeed,
         extra + mta_tax + tolls_amount + improvement_surcharge + congestion_surcharge + Airport_fee + cbd_congestion_fee
           AS other_fees,
         CASE WHEN day_of_week IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN hour_of_day >= 22 OR hour_of_day < 6 THEN 1 ELSE 0 END AS is_night,
         CASE WHEN hour_of_day BETWEEN 7 AND 10 OR hour_of_day BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
         CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 ELSE 0e0 END AS tip_percent,
         CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance ELSE 0e0 END AS fare_per_mile,
         CASE WHEN tip_amount > 0 THEN 1 ELSE 0 END AS tipped,
         CASE WHEN trip_duration_min > 0 THEN fare_amount / trip_duration_min ELSE 0e0 END AS fare_per_min,
         CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS is_raining,
         CASE WHEN precipitation > 2e-1 OR windspeed > 2e1 THEN 1 ELSE 0 END AS bad_weather,
         concat_ws('->', pickup_zone, dropoff_zone) AS route
  FROM weathered
), derived AS (
  SELECT * EXCLUDE (raw_temperature, raw_precipitation, raw_windspeed),
         CASE WHEN raw_temperature IS NULL OR isnan(raw_temperature) THEN 0e0 ELSE raw_temperature END AS temperature,
         CASE WHEN raw_precipitation IS NULL OR isnan(raw_precipitation) THEN 0e0 ELSE raw_precipitation END AS precipitation,
         CASE WHEN raw_windspeed IS NULL OR isnan(raw_windspeed) THEN 0e0 ELSE raw_windspeed END AS windspeed
  FROM featured
), der_vals AS (
  UNPIVOT (SELECT trip_duration_min, speed_mph, fare_per_mile, fare_per_min FROM derived)
  ON trip_duration_min, speed_mph, fare_per_mile, fare_per_min
  INTO NAME column_name VALUE v
), der_ranked AS (
  SELECT column_name, v,
         row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM der_vals WHERE v IS NOT NULL AND NOT isnan(v)
), der_q AS (
  SELECT column_name,
         max(CASE WHEN rn = ceil(0.25e0 * n) THEN v END) AS q1,
         max(CASE WHEN rn = ceil(0.75e0 * n) THEN v END) AS q3
  FROM der_ranked GROUP BY column_name
), der_f AS (
  SELECT column_name, q1 - 1.5e0 * (q3 - q1) AS lo, q3 + 1.5e0 * (q3 - q1) AS hi FROM der_q
)
SELECT d.hour_of_day, d.date, d.driver_id, d.start_time, d.end_time, d.passenger_count, d.distance_miles,
       d.fare, d.tip, d.pickup_borough, d.pickup_zone, d.pickup_service_zone, d.dropoff_borough,
       d.dropoff_zone, d.dropoff_service_zone, d.trip_duration_min, d.day_of_week, d.month, d.speed_mph,
       d.temperature, d.precipitation, d.windspeed, d.other_fees, d.is_weekend, d.is_night, d.is_rush_hour,
       d.tip_percent, d.fare_per_mile, d.tipped, d.fare_per_min, d.is_raining, d.bad_weather, d.route
FROM derived d,
  (SELECT * FROM der_f WHERE column_name = 'trip_duration_min') a,
  (SELECT * FROM der_f WHERE column_name = 'speed_mph') b,
  (SELECT * FROM der_f WHERE column_name = 'fare_per_mile') c,
  (SELECT * FROM der_f WHERE column_name = 'fare_per_min') e
WHERE d.trip_duration_min BETWEEN a.lo AND a.hi AND d.trip_duration_min >= 1e0
  AND d.speed_mph BETWEEN b.lo AND b.hi AND d.speed_mph >= 1e0
  AND d.fare_per_mile BETWEEN c.lo AND c.hi AND d.fare_per_mile >= 0e0
  AND d.fare_per_min BETWEEN e.lo AND e.hi AND d.fare_per_min >= 0e0
  AND d.passenger_count > 0
