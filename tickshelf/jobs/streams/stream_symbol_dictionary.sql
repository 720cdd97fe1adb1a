SELECT symbol, (row_number() OVER (ORDER BY min(seq)) - 1)::INTEGER AS symbol_id,
       count(DISTINCT seq) AS row_count, min(seq) AS first_seq
FROM trade_feed
WHERE symbol IS NOT NULL
GROUP BY symbol
