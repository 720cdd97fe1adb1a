WITH stored AS (
    SELECT seq, symbol, price, amount, ts FROM trades WHERE ts IS NOT NULL
    UNION ALL
    SELECT DISTINCT seq, symbol, price, amount, ts
    FROM trade_feed
    WHERE ts > (SELECT coalesce(max(ts), TIMESTAMP '-infinity') FROM trades)
)
SELECT *, date_trunc('month', ts)::TIMESTAMP AS partition_start FROM stored
