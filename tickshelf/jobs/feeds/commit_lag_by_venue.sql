WITH arrivals AS (
    SELECT venue_id, epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts) AS lateness
    FROM trades
    WHERE ts IS NOT NULL
)
SELECT venue_id, lag_seconds,
       count(*) AS trade_count,
       count(*) FILTER (lateness BETWEEN 1 AND lag_seconds * 1000000) AS sorted_at_most,
       count(*) FILTER (lateness > lag_seconds * 1000000) AS merged_at_least
FROM (SELECT *, unnest(range(2, 11))::INTEGER AS lag_seconds FROM arrivals)
GROUP BY venue_id, lag_seconds
