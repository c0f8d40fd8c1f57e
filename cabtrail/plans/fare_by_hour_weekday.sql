-- Mean fare by pickup hour (rows) and weekday 1 = Monday .. 7 = Sunday (columns), raw pass kept trips.
PIVOT (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
              CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week, fare_amount
       FROM clean_trips)
ON day_of_week IN (1, 2, 3, 4, 5, 6, 7) USING avg(fare_amount) GROUP BY hour_of_day
