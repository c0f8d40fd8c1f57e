-- One row per local hour: exact repeated rows once, then the mean reading.
WITH parsed AS (
  SELECT DISTINCT time AS raw_time, temperature, precipitation, windspeed,
         CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2})')
              THEN coalesce(try_strptime(time, '%Y-%m-%d %H:%M:%S'), try_strptime(time, '%Y-%m-%dT%H:%M')) END AS t
  FROM hourly_weather
)
SELECT CAST(date_trunc('hour', t) AS DATE) AS date, CAST(hour(t) AS INTEGER) AS hour_of_day,
       CAST(date_trunc('hour', t) AS TIMESTAMP) AS time,
       avg(temperature) AS temperature, avg(precipitation) AS precipitation, avg(windspeed) AS windspeed
FROM parsed WHERE t IS NOT NULL
GROUP BY date_trunc('hour', t), hour(t)
