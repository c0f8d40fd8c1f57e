-- The ten pickup zones with the most prepared trips.
WITH z AS (
  SELECT pickup_borough, pickup_zone, count(*) AS trips, sum(fare) AS fare_total
  FROM prepared_trips GROUP BY pickup_borough, pickup_zone
), r AS (
  SELECT *, rank() OVER (ORDER BY trips DESC, pickup_zone ASC NULLS LAST, pickup_borough ASC) AS rank FROM z
)
SELECT * FROM r WHERE rank <= 10
