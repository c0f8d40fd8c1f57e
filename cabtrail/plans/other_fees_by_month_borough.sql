PIVOT (SELECT pickup_borough, month, other_fees FROM prepared_trips)
ON month IN (1, 2, 3) USING sum(other_fees) GROUP BY pickup_borough
