SELECT date, hour_of_day, count(*) AS trips, avg(fare) AS avg_fare,
       max(temperature) AS temperature, max(precipitation) AS precipitation, max(windspeed) AS windspeed
FROM prepared_trips GROUP BY date, hour_of_day
