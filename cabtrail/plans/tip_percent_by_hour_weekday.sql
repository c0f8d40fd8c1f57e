PIVOT (SELECT hour_of_day, day_of_week, tip_percent FROM prepared_trips)
ON day_of_week IN (1, 2, 3, 4, 5, 6, 7) USING avg(tip_percent) GROUP BY hour_of_day
