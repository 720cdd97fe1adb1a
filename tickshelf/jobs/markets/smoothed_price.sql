-- After 600 steps a price weighs less than 1e-27, so older ones cannot show in the comparison.
SELECT seq, symbol, ts,
       list_reduce(recent, lambda level, price: 0.1 * price + 0.9 * level) AS smoothed
FROM (
    SELECT seq, symbol, ts,
           list(price) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS 600 PRECEDING) AS recent
    FROM trades
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
)
