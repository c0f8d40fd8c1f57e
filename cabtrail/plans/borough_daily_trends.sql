-- Daily trips, fares and tips per pickup borough on a calendar without gaps, with the weekly average and its change.
WITH days AS (
  SELECT b.pickup_borough, CAST(d.day AS DATE) AS date
  FROM (SELECT DISTINCT pickup_borough FROM prepared_trips) b,
       (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY)) AS day) d
), daily AS (
  SELECT pickup_borough, date, count(*) AS trips, sum(fare) AS total_fare, avg(tip_percent) AS avg_tip_percent
  FROM prepared_trips GROUP BY ALL
), filled AS (
  SELECT pickup_borough, date, coalesce(trips, 0) AS trips, coalesce(total_fare, 0e0) AS total_fare, avg_tip_percent
  FROM days LEFT JOIN daily USING (pickup_borough, date)
), weekly AS (
  SELECT *, CASE WHEN date >= DATE '2025-01-07' THEN avg(trips) OVER w END AS trips_7d
  FROM filled WINDOW w AS (PARTITION BY pickup_borough ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT *, trips_7d / nullif(lag(trips_7d, 7) OVER (PARTITION BY pickup_borough ORDER BY date), 0) AS weekly_ratio FROM weekly
