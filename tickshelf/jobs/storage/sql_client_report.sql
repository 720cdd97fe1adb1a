SELECT seq,
       symbol || ' [price=' || price || ', amount=' || amount
           || ', timestamp=' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%g000Z - %Y-%m-%d %H:%M:%S.')
           || coalesce(nullif(rtrim(strftime(ts, '%f'), '0'), ''), '0') || ']' AS line
FROM trades
WHERE symbol = 'EURO'
  AND price > 49.99 AND NOT isnan(price)
  AND amount > 15.0 AND NOT isnan(amount)
  AND ts BETWEEN TIMESTAMP '2022-12-01' AND TIMESTAMP '2023-02-01'
