WITH literals AS (
    SELECT DISTINCT literal,
           try_strptime(literal || substr('0001-01-01T00:00:00', length(literal) + 1),
                        '%Y-%m-%dT%H:%M:%S') AS first_instant
    FROM (SELECT unnest([range_from, range_to]) AS literal FROM saved_scans)
    WHERE regexp_full_match(literal, '\d{4}(-\d\d(-\d\d(T\d\d(:\d\d(:\d\d)?)?)?)?)?')
      AND literal[:4] BETWEEN '0001' AND '9998'
)
SELECT scan_id,
       (row_number() OVER (PARTITION BY scan_id ORDER BY t.ts DESC, t.seq DESC))::INTEGER AS hit_no,
       count(*) OVER (PARTITION BY scan_id) AS match_count,
       t.seq, t.symbol, t.price, t.amount, t.ts
FROM saved_scans s
JOIN literals low ON range_from = low.literal
JOIN literals high ON range_to = high.literal
JOIN trades t
    ON t.ts BETWEEN low.first_instant AND high.first_instant
    AND (s.symbol IS NULL OR t.symbol = s.symbol)
    AND (s.price_above IS NULL OR (t.price > s.price_above AND NOT isnan(t.price)))
    AND (s.amount_above IS NULL OR (t.amount > s.amount_above AND NOT isnan(t.amount)))
QUALIFY hit_no <= 10
