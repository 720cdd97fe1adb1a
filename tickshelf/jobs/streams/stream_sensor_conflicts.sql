SELECT sensor, measured_at, count(*) AS variant_count, max(last_seq) AS last_seq
FROM (
    SELECT sensor, measured_at, max(seq) AS last_seq
    FROM sensor_readings
    WHERE sensor IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY sensor, measured_at, temperature, humidity
)
GROUP BY sensor, measured_at
HAVING count(*) > 1
