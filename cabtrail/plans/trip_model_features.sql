-- The ten model features over labelled, timed and weathered in-period trips.
WITH b AS (
  SELECT l.fare, l.tip, l.distance_miles, l.pickup_zone, l.dropoff_zone,
         (floor(epoch_us(l.end_time) / 1e6) - floor(epoch_us(l.start_time) / 1e6)) / 60e0 AS trip_duration_min,
         CAST(hour(l.start_time) AS INTEGER) AS hour_of_day, CAST(isodow(l.start_time) AS INTEGER) AS day_of_week,
         w.precipitation, w.windspeed
  FROM labelled_trips l
  LEFT JOIN weather_lookup w
    ON CAST(l.start_time AS DATE) = w.date AND CAST(hour(l.start_time) AS INTEGER) = w.hour_of_day
)
SELECT fare, tip, distance_miles, trip_duration_min, hour_of_day, day_of_week, precipitation, windspeed,
       pickup_zone, dropoff_zone,
       CASE WHEN day_of_week IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour_of_day >= 22 OR hour_of_day < 6 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN hour_of_day BETWEEN 7 AND 10 OR hour_of_day BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
       CASE WHEN fare > 0 THEN tip / fare * 100 ELSE 0e0 END AS tip_percent,
       CASE WHEN distance_miles > 0 THEN fare / distance_miles ELSE 0e0 END AS fare_per_mile,
       CASE WHEN tip > 0 THEN 1 ELSE 0 END AS tipped,
       CASE WHEN trip_duration_min > 0 THEN fare / trip_duration_min ELSE 0e0 END AS fare_per_min,
       CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS is_raining,
       CASE WHEN precipitation > 2e-1 OR windspeed > 2e1 THEN 1 ELSE 0 END AS bad_weather,
       concat_ws('->', pickup_zone, dropoff_zone) AS route
FROM b
