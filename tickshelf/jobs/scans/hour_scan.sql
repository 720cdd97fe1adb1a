SELECT seq, symbol, price, amount, ts
FROM trades
WHERE price > 0.1 AND NOT isnan(price) AND date_trunc('hour', ts) = TIMESTAMP '2023-02-13 15:00:00'
