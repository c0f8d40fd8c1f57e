PIVOT (SELECT borough, CAST(hour(data_as_of) AS INTEGER) AS h, speed FROM traffic_period_readings)
ON h IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23)
USING avg(speed) GROUP BY borough
