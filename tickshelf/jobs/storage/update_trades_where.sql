SELECT seq, symbol,
       if(is_split, price / 2, price) AS price, if(is_split, amount * 2, amount) AS amount, ts
FROM (
    SELECT *, symbol = 'OTHER' AND year(ts) = 2023 AND month(ts) = 1 AS is_split
    FROM trades
    WHERE ts IS NOT NULL
)
