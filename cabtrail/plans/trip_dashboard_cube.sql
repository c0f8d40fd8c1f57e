-- Prepared trips by every subset of month, borough, weekday and hour; NULL stands for all values.
SELECT month, pickup_borough, day_of_week, hour_of_day, count(*) AS trips, sum(fare) AS total_fare, avg(fare) AS avg_fare,
       avg(tip_percent) AS avg_tip_percent, avg(trip_duration_min) AS avg_duration_min, avg(speed_mph) AS avg_speed_mph
FROM prepared_trips GROUP BY CUBE (month, pickup_borough, day_of_week, hour_of_day)
