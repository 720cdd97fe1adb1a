WITH stored AS (
    SELECT seq, symbol, price, amount, ts, false AS from_feed FROM trades
    UNION ALL
    SELECT DISTINCT seq, symbol, price, amount, ts, true
    FROM trade_feed ANTI JOIN trades USING (seq, ts)
)
SELECT *
FROM stored
WHERE symbol = 'EURO'
  AND price > 49.99 AND NOT isnan(price)
  AND amount > 15.0 AND NOT isnan(amount)
  AND ts BETWEEN TIMESTAMP '2022-12-01' AND TIMESTAMP '2023-02-01'
