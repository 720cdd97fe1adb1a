WITH standing AS (
    SELECT symbol, venue_id, ask - bid AS spread, ts AS since,
           least(lead(ts) OVER (PARTITION BY symbol, venue_id ORDER BY ts, seq),
                 ts + INTERVAL 1 HOUR) AS until
    FROM (SELECT DISTINCT * FROM quotes)
    WHERE symbol IS NOT NULL AND venue_id IS NOT NULL AND ts IS NOT NULL
      AND isfinite(bid) AND isfinite(ask) AND 0 < bid AND bid <= ask
), by_day AS (
    SELECT *,
           epoch_us(least(until, (quote_date + 1)::TIMESTAMP))
               - epoch_us(greatest(since, quote_date::TIMESTAMP)) AS stood
    FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS quote_date FROM standing)
)
SELECT symbol, venue_id, quote_date,
       sum(stood)::BIGINT AS quoted_micros, sum(spread * stood) / sum(stood) AS mean_spread
FROM by_day
WHERE stood > 0
GROUP BY ALL
