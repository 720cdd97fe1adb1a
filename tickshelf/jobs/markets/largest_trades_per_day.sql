SELECT symbol, ts::DATE AS trade_date,
       (row_number() OVER (same_day ORDER BY price * amount DESC, ts, seq))::INTEGER AS size_rank,
       seq, price * amount AS notional,
       price * amount / sum(price * amount) OVER same_day AS day_share
FROM trades
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
  AND isfinite(amount) AND amount > 0
WINDOW same_day AS (PARTITION BY symbol, ts::DATE)
QUALIFY size_rank <= 3
