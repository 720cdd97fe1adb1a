WITH arrivals AS (
    SELECT ts,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM trades
    WHERE ts IS NOT NULL
), delays AS (
    SELECT *, greatest(epoch_us(newest) - epoch_us(ts), 0) AS lateness FROM arrivals
)
SELECT ts::DATE AS trade_date,
       CASE WHEN lateness = 0 THEN 'in_order'
            WHEN lateness <= 2000000 THEN 'within_2s'
            WHEN lateness <= 10000000 THEN 'within_10s'
            ELSE 'beyond_10s'
       END AS band,
       count(*) AS trade_count,
       max(lateness) AS max_late_micros,
       count(*) FILTER (date_trunc('month', ts) < date_trunc('month', newest))
           AS past_partition_count
FROM delays
GROUP BY ALL
