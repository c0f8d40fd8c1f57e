PIVOT (SELECT bad_weather, hour_of_day, fare FROM prepared_trips)
ON hour_of_day IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23)
USING avg(fare) GROUP BY bad_weather
