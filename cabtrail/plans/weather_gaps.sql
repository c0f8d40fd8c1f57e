WITH hours AS (
  SELECT generate_series AS hour
  FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)
), readings AS (
  SELECT CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2})')
              THEN coalesce(try_strptime(time, '%Y-%m-%d %H:%M:%S'), try_strptime(time, '%Y-%m-%dT%H:%M')) END AS t
  FROM hourly_weather
), per_hour AS (
  SELECT t AS hour, count(*) AS n FROM readings WHERE t IS NOT NULL GROUP BY t
)
SELECT h.hour, CASE WHEN p.n IS NULL THEN 'missing' ELSE 'repeated' END AS issue, coalesce(p.n, 0) AS rows
FROM hours h LEFT JOIN per_hour p ON h.hour = p.hour
WHERE p.n IS NULL OR p.n > 1
