WITH ends AS (
  SELECT 'pickup' AS role, PULocationID AS location_id FROM period_trips
  UNION ALL
  SELECT 'dropoff' AS role, DOLocationID AS location_id FROM period_trips
)
SELECT role, location_id, count(*) AS trips FROM ends
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY role, location_id
