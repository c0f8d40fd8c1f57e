-- Raw trips with NULL and NaN optional amounts replaced by 0.0.
SELECT * REPLACE (
  CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0e0 ELSE tip_amount END AS tip_amount,
  CASE WHEN extra IS NULL OR isnan(extra) THEN 0e0 ELSE extra END AS extra,
  CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 0e0 ELSE mta_tax END AS mta_tax,
  CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 0e0 ELSE tolls_amount END AS tolls_amount,
  CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 0e0 ELSE improvement_surcharge END AS improvement_surcharge,
  CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0e0 ELSE congestion_surcharge END AS congestion_surcharge,
  CASE WHEN Airport_fee IS NULL OR isnan(Airport_fee) THEN 0e0 ELSE Airport_fee END AS Airport_fee,
  CASE WHEN cbd_congestion_fee IS NULL OR isnan(cbd_congestion_fee) THEN 0e0 ELSE cbd_congestion_fee END AS cbd_congestion_fee
) FROM trip_records
