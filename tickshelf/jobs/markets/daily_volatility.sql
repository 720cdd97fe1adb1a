WITH steps AS (
    SELECT symbol, ts::DATE AS trade_date,
           ln(price / lag(price) OVER same_day) AS log_return,
           1 - price / max(price) OVER same_day AS drawdown
    FROM trades
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
    WINDOW same_day AS (PARTITION BY symbol, ts::DATE ORDER BY ts, seq)
)
SELECT symbol, trade_date, count(*) - 1 AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility, max(drawdown) AS max_drawdown
FROM steps
GROUP BY symbol, trade_date
HAVING count(*) > 1
