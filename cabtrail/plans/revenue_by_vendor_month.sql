PIVOT (SELECT driver_id, month, fare FROM prepared_trips)
ON month IN (1, 2, 3) USING sum(fare) GROUP BY driver_id
