WITH stored AS (
    SELECT seq, symbol, price, ts, NULL::INTEGER AS batch_no FROM trades WHERE ts IS NOT NULL
    UNION ALL
    SELECT seq, symbol, price, ts, min(batch_no)
    FROM trade_feed ANTI JOIN trades USING (seq, ts)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT b.batch_no, count(ts) AS table_rows, max(ts) AS last_ts,
       last(price ORDER BY ts, seq) FILTER (symbol = 'EURO') AS euro_price
FROM (SELECT DISTINCT batch_no FROM trade_feed) b
LEFT JOIN stored s ON s.batch_no IS NULL OR s.batch_no <= b.batch_no
GROUP BY b.batch_no
