WITH once AS (SELECT DISTINCT ON (reading_id) * FROM traffic_period_readings)
SELECT link_id, date_trunc('hour', data_as_of) AS hour_start, count(*) AS readings, avg(speed) AS avg_speed,
       count(*) FILTER (WHERE status = -101) AS faults
FROM once GROUP BY link_id, date_trunc('hour', data_as_of)
