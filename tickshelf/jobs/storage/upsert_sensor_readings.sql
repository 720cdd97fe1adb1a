SELECT sensor, measured_at, seq, temperature, humidity
FROM sensor_readings
WHERE sensor IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor, measured_at ORDER BY seq DESC) = 1
