WITH fields AS (
    SELECT m.msg_id, m.venue_id, v.wire_format, v.price_divisor, v.amount_divisor, v.clock_micros,
           CASE WHEN v.wire_format = 'csv' THEN string_split(payload, ',')
                WHEN json_valid(payload)
                THEN json_extract_string(payload, ['$.ticker', '$.price', '$.amount', '$.time'])
           END AS field
    FROM (SELECT DISTINCT * FROM venue_messages) m
    LEFT JOIN venues v
        ON m.venue_id = v.venue_id AND v.wire_format IN ('csv', 'json')
        AND least(v.price_divisor, v.amount_divisor, v.clock_micros) >= 1
), judged AS (
    SELECT f.*, t.symbol,
           CASE WHEN wire_format IS NULL THEN 'unknown_venue'
                WHEN (len(field) = 4 AND field[1] IS NOT NULL
                      AND regexp_full_match(field[2], '[0-9]{1,18}')
                      AND regexp_full_match(field[3], '[0-9]{1,18}')
                      AND regexp_full_match(field[4], '[0-9]{1,18}')) IS NOT TRUE THEN 'malformed'
                WHEN field[4]::HUGEINT * clock_micros >= 253402300800000000 THEN 'bad_time'
                WHEN t.symbol IS NULL THEN 'unknown_ticker'
                ELSE 'ok'
           END AS status
    FROM fields f
    LEFT JOIN venue_tickers t ON f.venue_id = t.venue_id AND f.field[1] = t.ticker
)
SELECT msg_id, venue_id, status,
       CASE WHEN status = 'ok' THEN symbol END AS symbol,
       CASE WHEN status = 'ok' THEN field[2]::BIGINT / price_divisor END AS price,
       CASE WHEN status = 'ok' THEN field[3]::BIGINT / amount_divisor END AS amount,
       CASE WHEN status = 'ok' THEN make_timestamp(field[4]::BIGINT * clock_micros) END AS ts
FROM judged
