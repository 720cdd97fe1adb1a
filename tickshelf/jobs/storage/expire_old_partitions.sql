WITH months AS (
    SELECT date_trunc('month', ts)::TIMESTAMP AS partition_start, count(*) AS rows_before,
           max(ts) AS last_ts
    FROM trades
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT partition_start,
       partition_start + INTERVAL 1 MONTH <= max(last_ts) OVER () - INTERVAL 60 DAY AS dropped,
       rows_before,
       if(dropped, 0, rows_before) AS rows_after
FROM months
