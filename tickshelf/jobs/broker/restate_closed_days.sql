WITH received AS (
    FROM trades
    UNION ALL SELECT DISTINCT * EXCLUDE (batch_no) FROM trade_feed ANTI JOIN trades USING (seq, ts)
), latest AS (
    SELECT trade_seq AS seq, arg_max(new_price, correction_id) AS new_price,
           arg_max(new_amount, correction_id) AS new_amount
    FROM trade_corrections GROUP BY trade_seq
), reported AS (
    SELECT 1 AS report, * FROM trades
    UNION ALL BY NAME
    SELECT 2 AS report, received.* REPLACE (coalesce(new_price, price) AS price,
                                            coalesce(new_amount, amount) AS amount)
    FROM received LEFT JOIN latest ON received.seq = latest.seq
), booked AS (
    SELECT *, first_value(price) OVER (
        PARTITION BY report, symbol, ts::DATE ORDER BY ts DESC, seq DESC) AS close
    FROM reported LEFT JOIN accounts USING (account_id)
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND side IN ('buy', 'sell')
      AND isfinite(price) AND price > 0 AND price < 1e9
      AND isfinite(amount) AND amount > 0 AND amount < 1e9
), earned AS (
    SELECT report, ts::DATE AS trade_date, t.venue_id, t.tier,
           amount * (price * coalesce(markup_bps, 0) / 10000
                     + if(side = 'buy', price - close, close - price)) AS earned
    FROM booked t
    LEFT JOIN pricing_rules r
        ON r.valid_from <= t.ts
        AND (r.venue_id IS NULL OR r.venue_id = t.venue_id) AND (r.tier IS NULL OR r.tier = t.tier)
    QUALIFY row_number() OVER (
        PARTITION BY report, seq, ts
        ORDER BY r.venue_id IS NULL, r.tier IS NULL, r.valid_from DESC, r.rule_id DESC
    ) = 1
)
SELECT trade_date, venue_id, tier,
       count(*) FILTER (report = 1) AS first_count,
       coalesce(sum(earned) FILTER (report = 1), 0) AS first_pnl,
       count(*) FILTER (report = 2) AS trade_count,
       coalesce(sum(earned) FILTER (report = 2), 0) AS pnl
FROM earned GROUP BY ALL
