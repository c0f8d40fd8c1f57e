SELECT route, count(*) AS trips, avg(fare) AS avg_fare FROM prepared_trips GROUP BY route
