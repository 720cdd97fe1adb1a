SELECT 'period_start' AS reading, seq, symbol, price, amount, ts
FROM trades
WHERE ts BETWEEN TIMESTAMP '2022-12-01' AND TIMESTAMP '2023-02-01'
UNION ALL
SELECT 'period_end', seq, symbol, price, amount, ts
FROM trades
WHERE ts >= TIMESTAMP '2022-12-01' AND ts < TIMESTAMP '2023-03-01'
