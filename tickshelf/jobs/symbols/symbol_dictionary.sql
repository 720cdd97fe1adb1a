WITH arrivals AS (
    SELECT symbol, min(seq) AS first_seq, 'trades' AS source FROM trades GROUP BY symbol
    UNION ALL
    SELECT symbol, min(seq), 'trade_feed'
    FROM trade_feed ANTI JOIN trades USING (symbol)
    GROUP BY symbol
)
SELECT symbol,
       (row_number() OVER (ORDER BY source = 'trade_feed', first_seq) - 1)::INTEGER AS symbol_id,
       first_seq, source
FROM arrivals
WHERE symbol IS NOT NULL
