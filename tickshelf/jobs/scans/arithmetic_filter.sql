SELECT seq, symbol, ts AS traded_at, price * amount AS notional, price / amount AS price_ratio
FROM trades
WHERE isfinite(price) AND isfinite(amount) AND amount <> 0 AND symbol <> 'EURO'
  AND price * amount > 500 AND price / amount <= 10 AND price - 0.1 * amount >= 20
