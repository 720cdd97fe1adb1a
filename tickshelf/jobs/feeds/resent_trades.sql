SELECT seq, symbol, ts,
       min(seq) OVER copies AS original_seq, row_number() OVER copies - 1 AS copy_no
FROM trades
WHERE ts IS NOT NULL
WINDOW copies AS (PARTITION BY ts, symbol, price, amount, side, account_id, venue_id ORDER BY seq)
QUALIFY copy_no > 0
