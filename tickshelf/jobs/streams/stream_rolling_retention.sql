SELECT DISTINCT seq, sensor, temperature, humidity, measured_at,
       date_trunc('hour', measured_at) AS partition_start
FROM sensor_readings
WHERE date_trunc('hour', measured_at) + INTERVAL 1 HOUR
    > (SELECT max(measured_at) FROM sensor_readings) - INTERVAL 24 HOUR
