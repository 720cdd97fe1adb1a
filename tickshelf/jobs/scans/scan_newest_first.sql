SELECT row_number() OVER (ORDER BY ts DESC, seq DESC) AS scan_position,
       seq, symbol, price, amount, ts
FROM trades
WHERE ts IS NOT NULL
ORDER BY scan_position
LIMIT 1000
