WITH moments AS (
    SELECT DISTINCT sensor, measured_at AS last_seen
    FROM sensor_readings
    WHERE sensor IS NOT NULL AND measured_at IS NOT NULL
), neighbours AS (
    SELECT *, lead(last_seen) OVER (PARTITION BY sensor ORDER BY last_seen) AS resumed_at,
           max(last_seen) OVER () AS newest
    FROM moments
)
SELECT sensor, last_seen, resumed_at,
       epoch_us(coalesce(resumed_at, newest)) - epoch_us(last_seen) AS silent_micros
FROM neighbours
WHERE silent_micros > 3600000000
