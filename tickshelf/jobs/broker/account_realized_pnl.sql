WITH booked AS (
    SELECT seq, ts, symbol, account_id, side,
           TRY_CAST(price::VARCHAR AS DECIMAL(19, 4)) AS price,
           TRY_CAST(amount::VARCHAR AS DECIMAL(19, 4)) AS amount
    FROM trades t
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND side IN ('buy', 'sell')
      AND isfinite(t.price) AND t.price > 0 AND t.price < 1e9
      AND isfinite(t.amount) AND t.amount > 0 AND t.amount < 1e9
), running AS (
    SELECT *, if(side = 'buy', 1, -1) AS direction,
           sum(amount) OVER (PARTITION BY account_id, symbol, side ORDER BY ts, seq) AS through,
           least(sum(if(side = 'buy', amount, 0)) OVER holding,
                 sum(if(side = 'sell', amount, 0)) OVER holding) AS matched
    FROM booked
    WHERE account_id IS NOT NULL
    WINDOW holding AS (PARTITION BY account_id, symbol)
)
SELECT account_id, symbol,
       max(matched)::DECIMAL(28, 4) AS matched_amount,
       sum(-direction * price * (least(through, matched) - least(through - amount, matched)))
           ::DECIMAL(38, 8) AS realized_pnl,
       sum(direction * amount)::DECIMAL(28, 4) AS open_amount
FROM running
GROUP BY account_id, symbol
