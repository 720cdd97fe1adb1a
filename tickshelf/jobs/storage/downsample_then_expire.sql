SELECT ts::DATE AS trade_date, symbol,
       if(ts < TIMESTAMP '2023-02-01', 'summary', 'raw') AS source,
       count(*) AS trade_count,
       sum(amount) FILTER (isfinite(amount) AND amount > 0) AS volume,
       min(price) FILTER (isfinite(price) AND price > 0) AS low_price,
       max(price) FILTER (isfinite(price) AND price > 0) AS high_price
FROM trades
WHERE ts IS NOT NULL
GROUP BY ALL
