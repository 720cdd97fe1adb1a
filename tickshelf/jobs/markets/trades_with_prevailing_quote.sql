WITH standing AS (
    SELECT *
    FROM quotes
    WHERE symbol IS NOT NULL AND ts IS NOT NULL
      AND isfinite(bid) AND isfinite(ask) AND 0 < bid AND bid <= ask
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) = 1
)
SELECT t.seq, t.symbol, t.price, t.ts, q.seq AS quote_seq, q.bid, q.ask,
       epoch_us(t.ts) - epoch_us(q.ts) AS quote_age_micros
FROM trades t ASOF LEFT JOIN standing q ON t.symbol = q.symbol AND t.ts >= q.ts
