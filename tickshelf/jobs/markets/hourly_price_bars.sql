SELECT symbol, date_trunc('hour', ts) AS bar_start,
       first(price ORDER BY ts, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, seq) AS close_price,
       count(*) AS trade_count, sum(amount) AS volume, sum(price * amount) / sum(amount) AS vwap
FROM trades
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
  AND isfinite(amount) AND amount > 0
GROUP BY ALL
