WITH stored AS (
    SELECT seq, symbol, price, amount, ts FROM trades WHERE ts IS NOT NULL
    UNION ALL
    SELECT DISTINCT seq, symbol, price, amount, ts
    FROM trade_feed ANTI JOIN trades USING (seq, ts)
    WHERE ts IS NOT NULL
), patches AS (
    SELECT trade_seq AS seq,
           arg_max(new_price, correction_id) FILTER (new_price IS NOT NULL) AS new_price,
           arg_max(new_amount, correction_id) FILTER (new_amount IS NOT NULL) AS new_amount
    FROM trade_corrections
    GROUP BY trade_seq
), corrected AS (
    SELECT symbol, coalesce(new_price, price) AS price, coalesce(new_amount, amount) AS amount, ts
    FROM stored LEFT JOIN patches USING (seq)
)
SELECT date_trunc('month', ts)::TIMESTAMP AS partition_start, symbol,
       count(*) AS row_count, max(ts) AS last_ts,
       sum(price * amount)
           FILTER (isfinite(price) AND price > 0 AND isfinite(amount) AND amount > 0) AS turnover
FROM corrected
WHERE ts >= TIMESTAMP '2022-12-01'
GROUP BY ALL
