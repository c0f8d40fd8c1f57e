-- Raw cleaning pass with exact quartiles (value at rank ceil(p * n)).
WITH nonmissing AS (
  SELECT * FROM period_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), filled AS (
  SELECT * REPLACE (
    CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0e0 ELSE tip_amount END AS tip_amount,
    CASE WHEN extra IS NULL OR isnan(extra) THEN 0e0 ELSE extra END AS extra,
    CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 0e0 ELSE mta_tax END AS mta_tax,
    CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 0e0 ELSE tolls_amount END AS tolls_amount,
    CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 0e0 ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0e0 ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN Airport_fee IS NULL OR isnan(Airport_fee) THEN 0e0 ELSE Airport_fee END AS Airport_fee,
    CASE WHEN cbd_congestion_fee IS NULL OR isnan(cbd_congestion_fee) THEN 0e0 ELSE cbd_congestion_fee END AS cbd_congestion_fee
  ) FROM nonmissing
), vals AS (
  UNPIVOT (SELECT fare_amount, trip_distance, extra, tip_amount, mta_tax, tolls_amount,
                  improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
           FROM filled)
  ON fare_amount, trip_distance, extra, tip_amount, mta_tax, tolls_amount,
     improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
  INTO NAME column_name VALUE v
), ranked AS (
  SELECT column_name, v,
         row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM vals WHERE v IS NOT NULL AND NOT isnan(v)
), q AS (
  SELECT column_name,
         max(CASE WHEN rn = ceil(0.25e0 * n) THEN v END) AS q1,
         max(CASE WHEN rn = ceil(0.75e0 * n) THEN v END) AS q3
  FROM ranked GROUP BY column_name
), f AS (
  SELECT column_name, q1 - 1.5e0 * (q3 - q1) AS lo, q3 + 1.5e0 * (q3 - q1) AS hi FROM q
)
SELECT r.* FROM filled r,
  (SELECT * FROM f WHERE column_name = 'fare_amount') a,
  (SELECT * FROM f WHERE column_name = 'trip_distance') b,
  (SELECT * FROM f WHERE column_name = 'extra') c,
  (SELECT * FROM f WHERE column_name = 'tip_amount') d,
  (SELECT * FROM f WHERE column_name = 'mta_tax') e,
  (SELECT * FROM f WHERE column_name = 'tolls_amount') g,
  (SELECT * FROM f WHERE column_name = 'improvement_surcharge') h,
  (SELECT * FROM f WHERE column_name = 'total_amount') i,
  (SELECT * FROM f WHERE column_name = 'congestion_surcharge') j,
  (SELECT * FROM f WHERE column_name = 'Airport_fee') k,
  (SELECT * FROM f WHERE column_name = 'cbd_congestion_fee') l
WHERE r.fare_amount BETWEEN a.lo AND a.hi AND r.fare_amount >= 2.5e0
  AND r.trip_distance BETWEEN b.lo AND b.hi AND r.trip_distance >= 1e-1
  AND r.extra BETWEEN c.lo AND c.hi AND r.extra >= 0e0
  AND r.tip_amount BETWEEN d.lo AND d.hi AND r.tip_amount >= 0e0
  AND r.mta_tax BETWEEN e.lo AND e.hi AND r.mta_tax >= 0e0
  AND r.tolls_amount BETWEEN g.lo AND g.hi AND r.tolls_amount >= 0e0
  AND r.improvement_surcharge BETWEEN h.lo AND h.hi AND r.improvement_surcharge >= 0e0
  AND r.total_amount BETWEEN i.lo AND i.hi AND r.total_amount >= 0e0
  AND r.congestion_surcharge BETWEEN j.lo AND j.hi AND r.congestion_surcharge >= 0e0
  AND r.Airport_fee BETWEEN k.lo AND k.hi AND r.Airport_fee >= 0e0
  AND r.cbd_congestion_fee BETWEEN l.lo AND l.hi AND r.cbd_congestion_fee >= 0e0
  AND r.passenger_count > 0
