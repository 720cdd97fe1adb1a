WITH ids AS (
    SELECT symbol, (row_number() OVER (ORDER BY min(seq)) - 1)::INTEGER AS symbol_id
    FROM trades
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT seq, symbol_id, symbol, coalesce(symbol IN ('EURO', 'USD', 'UNLISTED'), false) AS selected
FROM trades LEFT JOIN ids USING (symbol)
