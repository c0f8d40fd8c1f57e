SELECT hour_of_day, day_of_week, count(*) AS trips, avg(fare) AS avg_fare
FROM prepared_trips WHERE pickup_service_zone = 'Airports' GROUP BY hour_of_day, day_of_week
