WITH variants AS (
    SELECT sensor, measured_at, count(DISTINCT seq) AS readings,
           min(seq) AS first_seq, max(seq) AS last_seq
    FROM sensor_readings
    WHERE sensor IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY sensor, measured_at, temperature, humidity
)
SELECT sensor, measured_at, sum(readings)::BIGINT AS reading_count, count(*) AS variant_count,
       min(first_seq) AS first_seq, max(last_seq) AS last_seq
FROM variants
GROUP BY sensor, measured_at
HAVING count(*) > 1
