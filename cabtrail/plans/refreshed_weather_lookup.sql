-- The hourly lookup with the latest valid reply of each hour in place of older readings.
WITH fetched AS (
  SELECT date_trunc('hour', r.time) AS time, r.temperature, r.precipitation, r.windspeed
  FROM weather_reply_rows r JOIN weather_payloads p USING (payload_id)
  WHERE r.time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', r.time) ORDER BY p.fetched_at DESC, payload_id DESC) = 1
), merged AS (
  SELECT time, temperature, precipitation, windspeed FROM fetched
  UNION ALL
  SELECT time, temperature, precipitation, windspeed FROM weather_lookup WHERE time NOT IN (SELECT time FROM fetched)
)
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour_of_day, CAST(time AS TIMESTAMP) AS time,
       temperature, precipitation, windspeed
FROM merged
