WITH g AS (SELECT passenger_count, hour_of_day, count(fare) AS n FROM prepared_trips GROUP BY 1, 2)
PIVOT g ON hour_of_day IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23)
USING first(n) GROUP BY passenger_count
