WITH kept AS (
    SELECT sensor, measured_at, arg_max(temperature, seq) AS temperature
    FROM sensor_readings r
    WHERE sensor IS NOT NULL AND measured_at IS NOT NULL AND isfinite(r.temperature)
    GROUP BY sensor, measured_at
), hours AS (
    SELECT sensor, date_trunc('hour', measured_at) AS hour_start,
           count(*) AS readings, avg(temperature) AS mean
    FROM kept
    GROUP BY ALL
), grid AS (
    SELECT sensor,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hours
    GROUP BY sensor
)
SELECT g.sensor, g.hour_start,
       if(a.hour_start = g.hour_start, a.readings, 0) AS reading_count,
       if(a.hour_start = g.hour_start, a.mean, NULL) AS mean_temperature,
       a.mean AS carried,
       coalesce(mean_temperature,
                a.mean + (b.mean - a.mean) * (epoch(g.hour_start) - epoch(a.hour_start))
                    / (epoch(b.hour_start) - epoch(a.hour_start))) AS interpolated
FROM grid g
ASOF JOIN hours a ON g.sensor = a.sensor AND g.hour_start >= a.hour_start
ASOF JOIN hours b ON g.sensor = b.sensor AND g.hour_start <= b.hour_start
