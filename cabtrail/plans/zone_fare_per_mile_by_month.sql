PIVOT (SELECT pickup_zone, month, fare_per_mile FROM prepared_trips)
ON month IN (1, 2, 3) USING avg(fare_per_mile) GROUP BY pickup_zone
