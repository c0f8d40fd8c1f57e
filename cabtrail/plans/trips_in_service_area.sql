-- Labelled trips whose both boroughs are present and not excluded (exact text).
SELECT * FROM labelled_trips
WHERE pickup_borough IS NOT NULL AND pickup_borough NOT IN ('Unknown', 'N/A', 'EWR')
  AND dropoff_borough IS NOT NULL AND dropoff_borough NOT IN ('Unknown', 'N/A', 'EWR')
