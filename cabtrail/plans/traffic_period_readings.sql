SELECT * FROM traffic_speeds
WHERE data_as_of >= TIMESTAMP '2025-01-01 00:00:00' AND data_as_of <= TIMESTAMP '2025-03-31 23:59:59'
