WITH closes AS (
    SELECT symbol, date_trunc('hour', ts) AS hour, last(price ORDER BY ts, seq) AS close
    FROM trades
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
), moves AS (
    SELECT *, ln(close / lag(close) OVER series) AS move,
           ln(lag(close) OVER series / lag(close, 2) OVER series) AS earlier
    FROM closes
    WINDOW series AS (PARTITION BY symbol ORDER BY hour)
)
SELECT symbol, count(*) AS pair_count,
       regr_intercept(move, earlier) AS intercept, regr_slope(move, earlier) AS slope,
       arg_max(close, hour) AS last_close,
       last_close * exp(intercept + slope * arg_max(move, hour)) AS next_close
FROM moves
WHERE earlier IS NOT NULL
GROUP BY symbol
HAVING count(*) >= 10 AND min(earlier) < max(earlier)
