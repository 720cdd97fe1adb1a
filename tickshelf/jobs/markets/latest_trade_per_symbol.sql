SELECT snapshot, seq, symbol, price, amount, ts
FROM (SELECT unnest(['latest', '2023-02']) AS snapshot, * FROM trades)
WHERE symbol IS NOT NULL AND ts IS NOT NULL
  AND (snapshot = 'latest' OR ts <= TIMESTAMP '2023-02-01')
QUALIFY row_number() OVER (PARTITION BY snapshot, symbol ORDER BY ts DESC, seq DESC) = 1
