WITH closes AS (
    SELECT symbol, ts::DATE AS day, last(price ORDER BY ts, seq) AS close
    FROM trades
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
), moves AS (
    SELECT today.symbol, today.day, ln(today.close / eve.close) AS move
    FROM closes today JOIN closes eve ON today.symbol = eve.symbol AND today.day = eve.day + 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       if(min(a.move) < max(a.move) AND min(b.move) < max(b.move), corr(a.move, b.move), NULL)
           AS correlation
FROM moves a JOIN moves b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 10
