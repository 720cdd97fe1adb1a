WITH stored AS (
    SELECT seq, symbol, price, amount, ts FROM trades WHERE ts IS NOT NULL
    UNION ALL
    SELECT DISTINCT seq, symbol, price, amount, ts
    FROM trade_feed ANTI JOIN trades USING (seq, ts)
    WHERE ts IS NOT NULL
)
SELECT *, date_trunc('month', ts)::TIMESTAMP AS partition_start FROM stored
