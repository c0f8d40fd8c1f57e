-- Raw trips with pickups in [2025-01-01, 2025-04-01), unchanged.
SELECT * FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-04-01 00:00:00'
