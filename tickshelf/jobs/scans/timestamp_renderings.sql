SELECT seq,
       epoch_us(ts) AS epoch_micros,
       epoch_micros - (epoch_micros % 1000 + 1000) % 1000 AS client_micros,
       make_timestamp(client_micros) AS client_ts,
       strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS iso_text
FROM trades
