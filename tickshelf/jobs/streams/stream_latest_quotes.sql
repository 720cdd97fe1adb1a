SELECT symbol, venue_id, seq, bid, ask, ts
FROM quotes
WHERE symbol IS NOT NULL AND venue_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, venue_id ORDER BY ts DESC, seq DESC) = 1
