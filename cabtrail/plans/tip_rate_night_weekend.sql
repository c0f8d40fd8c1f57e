PIVOT (SELECT is_night, is_weekend, CAST(tipped AS DOUBLE) AS tipped FROM prepared_trips)
ON is_weekend IN (0, 1) USING avg(tipped) GROUP BY is_night
