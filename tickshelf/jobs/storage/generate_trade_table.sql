WITH draws AS (
    SELECT seq,
           ('0x' || md5('42:symbol:' || seq)[:13])::BIGINT / pow(2, 52) AS for_symbol,
           ('0x' || md5('42:price:' || seq)[:13])::BIGINT / pow(2, 52) AS for_price,
           ('0x' || md5('42:amount:' || seq)[:13])::BIGINT / pow(2, 52) AS for_amount
    FROM (SELECT row_number() OVER () AS seq FROM trades)
)
SELECT seq,
       ['EURO', 'USD', 'OTHER'][1 + floor(for_symbol * 3)::INTEGER] AS symbol,
       for_price * 50 AS price,
       for_amount * 20 AS amount,
       TIMESTAMP '2023-01-01' + to_seconds(6 * seq) AS ts
FROM draws
