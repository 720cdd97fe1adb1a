WITH literals AS (
    SELECT DISTINCT literal,
           try_strptime(literal || substr('0001-01-01T00:00:00', length(literal) + 1),
                        '%Y-%m-%dT%H:%M:%S') AS first_instant
    FROM (SELECT in_period AS literal FROM saved_scans)
    WHERE regexp_full_match(literal, '\d{4}(-\d\d(-\d\d(T\d\d(:\d\d(:\d\d)?)?)?)?)?')
      AND literal[:4] BETWEEN '0001' AND '9998'
), scans AS (
    SELECT *, first_instant AS period_start,
           first_instant + CASE length(in_period)
               WHEN 4 THEN INTERVAL 1 YEAR
               WHEN 7 THEN INTERVAL 1 MONTH
               WHEN 10 THEN INTERVAL 1 DAY
               WHEN 13 THEN INTERVAL 1 HOUR
               WHEN 16 THEN INTERVAL 1 MINUTE
               ELSE INTERVAL 1 SECOND
           END AS period_end
    FROM saved_scans LEFT JOIN literals ON in_period = literal
    WHERE in_period IS NOT NULL
)
SELECT scan_id, period_start IS NOT NULL AS valid, period_start, period_end,
       if(period_start IS NULL, NULL, count(t.ts)) AS trade_count,
       min(t.ts) AS first_ts, max(t.ts) AS last_ts
FROM scans s
LEFT JOIN trades t
    ON t.ts >= period_start AND t.ts < period_end
    AND (s.symbol IS NULL OR t.symbol = s.symbol)
    AND (s.price_above IS NULL OR (t.price > s.price_above AND NOT isnan(t.price)))
    AND (s.amount_above IS NULL OR (t.amount > s.amount_above AND NOT isnan(t.amount)))
GROUP BY scan_id, period_start, period_end
