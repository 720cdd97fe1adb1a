WITH stored AS (
    SELECT seq, symbol, price, ts, NULL::INTEGER AS batch_no FROM trades WHERE ts IS NOT NULL
    UNION ALL
    SELECT seq, symbol, price, ts, min(batch_no)
    FROM trade_feed ANTI JOIN trades USING (seq, ts)
    WHERE ts IS NOT NULL
    GROUP BY ALL
), batches AS (
    SELECT batch_no, count(*) AS received_rows FROM trade_feed GROUP BY batch_no
), tables_before AS (
    SELECT b.batch_no, received_rows, count(s.ts) AS rows_before, max(s.ts) AS last_before,
           list(DISTINCT strftime(s.ts, '%Y-%m')) AS months_before
    FROM batches b LEFT JOIN stored s ON s.batch_no IS NULL OR s.batch_no < b.batch_no
    GROUP BY ALL
)
SELECT batch_no, received_rows,
       count(ts) AS added_rows,
       count(*) FILTER (ts <= last_before) AS late_rows,
       CASE WHEN added_rows = 0 THEN 'none' WHEN late_rows > 0 THEN 'merge' ELSE 'append' END
           AS write_kind,
       count(DISTINCT strftime(ts, '%Y-%m')) AS touched_partitions,
       count(DISTINCT strftime(ts, '%Y-%m'))
           FILTER (NOT list_contains(months_before, strftime(ts, '%Y-%m'))) AS new_partitions,
       rows_before + added_rows AS table_rows
FROM tables_before LEFT JOIN stored USING (batch_no)
GROUP BY batch_no, received_rows, rows_before
