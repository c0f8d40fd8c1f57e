-- Each in-period trip with the readings of its pickup date and hour.
SELECT CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour_of_day, CAST(t.tpep_pickup_datetime AS DATE) AS date,
       t.tpep_pickup_datetime AS start_time, t.fare_amount AS fare,
       w.temperature, w.precipitation, w.windspeed
FROM period_trips t
LEFT JOIN weather_lookup w
  ON CAST(t.tpep_pickup_datetime AS DATE) = w.date AND CAST(hour(t.tpep_pickup_datetime) AS INTEGER) = w.hour_of_day
