SELECT Zone AS zone, count(*) AS ids, list(LocationID ORDER BY LocationID) AS location_ids
FROM taxi_zones WHERE Zone IS NOT NULL GROUP BY Zone HAVING count(*) > 1
