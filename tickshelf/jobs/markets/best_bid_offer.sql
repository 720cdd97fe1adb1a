WITH used AS (
    SELECT *, ts::DATE AS day, row_number() OVER (ORDER BY ts, seq) AS place
    FROM (SELECT DISTINCT * FROM quotes)
    WHERE symbol IS NOT NULL AND venue_id IS NOT NULL AND ts IS NOT NULL
      AND isfinite(bid) AND isfinite(ask) AND 0 < bid AND bid <= ask
), books AS (
    SELECT q.seq, q.symbol, q.ts, latest.venue_id, latest.bid, latest.ask
    FROM used q
    JOIN (SELECT DISTINCT symbol, day, venue_id FROM used) v
        ON q.symbol = v.symbol AND q.day = v.day
    ASOF JOIN used latest
        ON q.symbol = latest.symbol AND q.day = latest.day AND v.venue_id = latest.venue_id
        AND q.place >= latest.place
)
SELECT seq, symbol, ts,
       max(bid) AS best_bid, first(venue_id ORDER BY bid DESC, venue_id) AS bid_venue_id,
       min(ask) AS best_ask, first(venue_id ORDER BY ask, venue_id) AS ask_venue_id,
       count(*)::INTEGER AS venue_count
FROM books
GROUP BY ALL
