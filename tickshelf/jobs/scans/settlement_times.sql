WITH parsed AS (
    SELECT *,
           if(regexp_full_match(settle_date, '\d{4}-\d\d-\d\d') AND settle_date >= '0001',
              try_strptime(settle_date, '%Y-%m-%d'), NULL) AS settle_start
    FROM trades LEFT JOIN venues USING (venue_id)
)
SELECT seq,
       CASE WHEN settle_date IS NULL THEN 'missing'
            WHEN settle_start IS NULL THEN 'malformed'
            WHEN close_micros IS NULL THEN 'unknown_venue'
            ELSE 'ok'
       END AS status,
       settle_start,
       settle_start + to_microseconds(close_micros) AS settles_at,
       epoch_us(settles_at) - epoch_us(ts) AS wait_micros
FROM parsed
