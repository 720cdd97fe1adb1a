WITH trials AS (
    SELECT tier, rival_bps, mid * amount AS value, unnest(range(1, 101))::INTEGER AS trial_bps
    FROM price_offers LEFT JOIN accounts USING (account_id)
    WHERE isfinite(rival_bps) AND isfinite(mid) AND mid > 0 AND isfinite(amount) AND amount > 0
), totals AS (
    SELECT tier, trial_bps, count(*) FILTER (trial_bps < rival_bps) AS won_offers,
           coalesce(sum(value) FILTER (trial_bps < rival_bps), 0) * trial_bps / 10000 AS revenue
    FROM trials
    GROUP BY tier, trial_bps
)
SELECT *, row_number() OVER (PARTITION BY tier ORDER BY revenue DESC, trial_bps) = 1 AS is_best
FROM totals
