SELECT DISTINCT *, date_trunc('hour', measured_at) AS partition_start
FROM sensor_readings
WHERE measured_at IS NOT NULL
