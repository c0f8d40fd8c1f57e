PIVOT (SELECT hour_of_day, day_of_week, trip_duration_min FROM prepared_trips)
ON day_of_week IN (1, 2, 3, 4, 5, 6, 7) USING avg(trip_duration_min) GROUP BY hour_of_day
