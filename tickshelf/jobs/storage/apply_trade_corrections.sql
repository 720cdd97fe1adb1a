WITH patches AS (
    SELECT trade_seq AS seq,
           arg_max(new_price, correction_id) FILTER (new_price IS NOT NULL) AS new_price,
           arg_max(new_amount, correction_id) FILTER (new_amount IS NOT NULL) AS new_amount
    FROM trade_corrections
    GROUP BY trade_seq
)
SELECT seq, symbol, coalesce(new_price, price) AS price, coalesce(new_amount, amount) AS amount, ts
FROM trades LEFT JOIN patches USING (seq)
WHERE ts IS NOT NULL
