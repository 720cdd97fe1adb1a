WITH moments AS (
    SELECT sensor, measured_at, count(*) > 1 AS faulty
    FROM (SELECT DISTINCT sensor, measured_at, temperature, humidity FROM sensor_readings)
    WHERE sensor IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY sensor, measured_at
), runs AS (
    SELECT *, count(*) FILTER (NOT faulty) OVER series AS run, lead(measured_at) OVER series AS next
    FROM moments
    WINDOW series AS (PARTITION BY sensor ORDER BY measured_at)
)
SELECT sensor, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS faulty_times, last(next ORDER BY measured_at) AS recovered_at
FROM runs
WHERE faulty
GROUP BY sensor, run
