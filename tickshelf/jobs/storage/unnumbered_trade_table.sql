SELECT symbol, price, amount, ts AS timestamp,
       rank() OVER (ORDER BY ts, batch_no NULLS FIRST) AS scan_rank,
       (symbol = 'EURO' AND price > 49.99 AND NOT isnan(price) AND amount > 15.0 AND NOT isnan(amount)
        AND ts BETWEEN '2022-12-01' AND '2023-02-01') IS TRUE AS hit
FROM (FROM trades UNION ALL BY NAME FROM trade_feed)
WHERE ts IS NOT NULL
