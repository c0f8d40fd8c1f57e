-- Every rejected in-period row as delivered, with the first stage that
-- rejects it and that stage's first failed rule.
WITH tagged AS (
  SELECT *,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime'
         WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime'
         WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'trip_distance'
         WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'fare_amount'
         WHEN total_amount IS NULL OR isnan(total_amount) THEN 'total_amount'
         WHEN passenger_count IS NULL THEN 'passenger_count'
         WHEN PULocationID IS NULL THEN 'PULocationID'
         WHEN DOLocationID IS NULL THEN 'DOLocationID' END AS r_missing,
    CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0e0 ELSE tip_amount END AS f_tip,
    CASE WHEN extra IS NULL OR isnan(extra) THEN 0e0 ELSE extra END AS f_extra,
    CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 0e0 ELSE mta_tax END AS f_mta,
    CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 0e0 ELSE tolls_amount END AS f_tolls,
    CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 0e0 ELSE improvement_surcharge END AS f_impr,
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0e0 ELSE congestion_surcharge END AS f_cong,
    CASE WHEN Airport_fee IS NULL OR isnan(Airport_fee) THEN 0e0 ELSE Airport_fee END AS f_airport,
    CASE WHEN cbd_congestion_fee IS NULL OR isnan(cbd_congestion_fee) THEN 0e0 ELSE cbd_congestion_fee END AS f_cbd
  FROM period_trips
), fence AS (
  SELECT max(lower) FILTER (WHERE column_name = 'fare_amount') AS fa_lo, max(upper) FILTER (WHERE column_name = 'fare_amount') AS fa_hi,
         max(lower) FILTER (WHERE column_name = 'trip_distance') AS td_lo, max(upper) FILTER (WHERE column_name = 'trip_distance') AS td_hi,
         max(lower) FILTER (WHERE column_name = 'extra') AS ex_lo, max(upper) FILTER (WHERE column_name = 'extra') AS ex_hi,
         max(lower) FILTER (WHERE column_name = 'tip_amount') AS ti_lo, max(upper) FILTER (WHERE column_name = 'tip_amount') AS ti_hi,
         max(lower) FILTER (WHERE column_name = 'mta_tax') AS mt_lo, max(upper) FILTER (WHERE column_name = 'mta_tax') AS mt_hi,
         max(lower) FILTER (WHERE column_name = 'tolls_amount') AS to_lo, max(upper) FILTER (WHERE column_name = 'tolls_amount') AS to_hi,
         max(lower) FILTER (WHERE column_name = 'improvement_surcharge') AS im_lo, max(upper) FILTER (WHERE column_name = 'improvement_surcharge') AS im_hi,
         max(lower) FILTER (WHERE column_name = 'total_amount') AS tt_lo, max(upper) FILTER (WHERE column_name = 'total_amount') AS tt_hi,
         max(lower) FILTER (WHERE column_name = 'congestion_surcharge') AS co_lo, max(upper) FILTER (WHERE column_name = 'congestion_surcharge') AS co_hi,
         max(lower) FILTER (WHERE column_name = 'Airport_fee') AS ai_lo, max(upper) FILTER (WHERE column_name = 'Airport_fee') AS ai_hi,
         max(lower) FILTER (WHERE column_name = 'cbd_congestion_fee') AS cb_lo, max(upper) FILTER (WHERE column_name = 'cbd_congestion_fee') AS cb_hi
  FROM raw_pass_fences
), raw_tagged AS (
  SELECT t.*,
    CASE WHEN NOT coalesce(fare_amount BETWEEN fa_lo AND fa_hi AND fare_amount >= 2.5e0, false) THEN 'fare_amount'
         WHEN NOT coalesce(trip_distance BETWEEN td_lo AND td_hi AND trip_distance >= 1e-1, false) THEN 'trip_distance'
         WHEN NOT coalesce(f_extra BETWEEN ex_lo AND ex_hi AND f_extra >= 0e0, false) THEN 'extra'
         WHEN NOT coalesce(f_tip BETWEEN ti_lo AND ti_hi AND f_tip >= 0e0, false) THEN 'tip_amount'
         WHEN NOT coalesce(f_mta BETWEEN mt_lo AND mt_hi AND f_mta >= 0e0, false) THEN 'mta_tax'
         WHEN NOT coalesce(f_tolls BETWEEN to_lo AND to_hi AND f_tolls >= 0e0, false) THEN 'tolls_amount'
         WHEN NOT coalesce(f_impr BETWEEN im_lo AND im_hi AND f_impr >= 0e0, false) THEN 'improvement_surcharge'
         WHEN NOT coalesce(total_amount BETWEEN tt_lo AND tt_hi AND total_amount >= 0e0, false) THEN 'total_amount'
         WHEN NOT coalesce(f_cong BETWEEN co_lo AND co_hi AND f_cong >= 0e0, false) THEN 'congestion_surcharge'
         WHEN NOT coalesce(f_airport BETWEEN ai_lo AND ai_hi AND f_airport >= 0e0, false) THEN 'Airport_fee'
         WHEN NOT coalesce(f_cbd BETWEEN cb_lo AND cb_hi AND f_cbd >= 0e0, false) THEN 'cbd_congestion_fee' END AS r_raw,
    CASE WHEN NOT coalesce(passenger_count > 0, false) THEN 'passenger_count' END AS r_pass,
    CASE WHEN pz.Borough IS NULL OR pz.Borough IN ('Unknown', 'N/A', 'EWR') THEN 'pickup_borough'
         WHEN dz.Borough IS NULL OR dz.Borough IN ('Unknown', 'N/A', 'EWR') THEN 'dropoff_borough' END AS r_zone,
    (floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60e0 AS dur
  FROM tagged t CROSS JOIN fence
  LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
), derived AS (
  SELECT *,
    CASE WHEN dur > 0 THEN trip_distance / (dur / 60e0) END AS speed,
    CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance ELSE 0e0 END AS fpm,
    CASE WHEN dur > 0 THEN fare_amount / dur ELSE 0e0 END AS fpmin,
    r_missing IS NULL AND r_raw IS NULL AND r_pass IS NULL AND r_zone IS NULL AS reaches_derived
  FROM raw_tagged
), vals AS (
  UNPIVOT (SELECT dur, speed, fpm, fpmin FROM derived WHERE reaches_derived)
  ON dur, speed, fpm, fpmin INTO NAME column_name VALUE v
), ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM vals WHERE v IS NOT NULL AND NOT isnan(v)
), q AS (
  SELECT column_name, max(CASE WHEN rn = ceil(0.25e0 * n) THEN v END) AS q1,
         max(CASE WHEN rn = ceil(0.75e0 * n) THEN v END) AS q3
  FROM ranked GROUP BY column_name
), dfence AS (
  SELECT max(q1 - 1.5e0 * (q3 - q1)) FILTER (WHERE column_name = 'dur') AS du_lo,
         max(q3 + 1.5e0 * (q3 - q1)) FILTER (WHERE column_name = 'dur') AS du_hi,
         max(q1 - 1.5e0 * (q3 - q1)) FILTER (WHERE column_name = 'speed') AS sp_lo,
         max(q3 + 1.5e0 * (q3 - q1)) FILTER (WHERE column_name = 'speed') AS sp_hi,
         max(q1 - 1.5e0 * (q3 - q1)) FILTER (WHERE column_name = 'fpm') AS pm_lo,
         max(q3 + 1.5e0 * (q3 - q1)) FILTER (WHERE column_name = 'fpm') AS pm_hi,
         max(q1 - 1.5e0 * (q3 - q1)) FILTER (WHERE column_name = 'fpmin') AS pn_lo,
         max(q3 + 1.5e0 * (q3 - q1)) FILTER (WHERE column_name = 'fpmin') AS pn_hi
  FROM q
), outcome AS (
  SELECT d.*,
    CASE WHEN NOT coalesce(dur BETWEEN du_lo AND du_hi AND dur >= 1e0, false) THEN 'trip_duration_min'
         WHEN NOT coalesce(speed BETWEEN sp_lo AND sp_hi AND speed >= 1e0, false) THEN 'speed_mph'
         WHEN NOT coalesce(fpm BETWEEN pm_lo AND pm_hi AND fpm >= 0e0, false) THEN 'fare_per_mile'
         WHEN NOT coalesce(fpmin BETWEEN pn_lo AND pn_hi AND fpmin >= 0e0, false) THEN 'fare_per_min' END AS r_derived
  FROM derived d CROSS JOIN dfence
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee,
       source_file,
       CASE WHEN r_missing IS NOT NULL THEN 'missing' WHEN r_raw IS NOT NULL THEN 'raw_range'
            WHEN r_pass IS NOT NULL THEN 'passengers' WHEN r_zone IS NOT NULL THEN 'zone'
            WHEN r_derived IS NOT NULL THEN 'derived_range' END AS reject_stage,
       coalesce(r_missing, r_raw, r_pass, r_zone, r_derived) AS reject_reason
FROM outcome
WHERE coalesce(r_missing, r_raw, r_pass, r_zone, r_derived) IS NOT NULL
