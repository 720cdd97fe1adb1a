SELECT t.seq, a.tier, r.rule_id, r.markup_bps,
       t.price * (1 + if(t.side = 'buy', 1, -1) * r.markup_bps / 10000) AS client_price
FROM trades t
LEFT JOIN accounts a USING (account_id)
LEFT JOIN pricing_rules r
    ON r.valid_from <= t.ts
    AND (r.venue_id IS NULL OR r.venue_id = t.venue_id) AND (r.tier IS NULL OR r.tier = a.tier)
WHERE t.ts IS NOT NULL AND isfinite(t.price) AND t.price > 0 AND t.side IN ('buy', 'sell')
QUALIFY row_number() OVER (
    PARTITION BY t.seq
    ORDER BY r.venue_id IS NULL, r.tier IS NULL, r.valid_from DESC, r.rule_id DESC
) = 1
