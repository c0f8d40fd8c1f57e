SELECT pickup_borough, dropoff_borough, count(*) AS trips, avg(fare) AS avg_fare
FROM prepared_trips GROUP BY pickup_borough, dropoff_borough
