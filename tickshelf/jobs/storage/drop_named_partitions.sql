SELECT seq, symbol, price, amount, ts, ts::DATE::TIMESTAMP AS partition_start
FROM trades
WHERE year(ts) <> 2021 AND strftime(ts, '%Y-%m') <> '2022-11' AND ts::DATE <> DATE '2023-01-01'
