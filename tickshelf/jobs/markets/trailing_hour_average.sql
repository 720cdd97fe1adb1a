SELECT seq, symbol, ts, price,
       count(*) OVER past_hour AS trade_count,
       sum(price * amount) OVER past_hour / sum(amount) OVER past_hour AS vwap,
       min(price) OVER past_hour AS low_price,
       max(price) OVER past_hour AS high_price
FROM trades
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
  AND isfinite(amount) AND amount > 0
WINDOW past_hour AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
