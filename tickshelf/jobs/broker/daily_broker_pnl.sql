WITH booked AS (
    SELECT seq, ts, symbol, account_id, side,
           TRY_CAST(price::VARCHAR AS DECIMAL(19, 4)) AS price,
           TRY_CAST(amount::VARCHAR AS DECIMAL(19, 4)) AS amount
    FROM trades t
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND side IN ('buy', 'sell')
      AND isfinite(t.price) AND t.price > 0 AND t.price < 1e9
      AND isfinite(t.amount) AND t.amount > 0 AND t.amount < 1e9
), running AS (
    SELECT symbol, ts::DATE AS trade_date, price,
           count(*) OVER (PARTITION BY symbol, ts::DATE) AS trade_count,
           sum(if(side = 'buy', -amount, amount)) OVER history AS held,
           sum(if(side = 'buy', amount, -amount) * price) OVER history AS cash
    FROM booked
    WINDOW history AS (PARTITION BY symbol ORDER BY ts, seq)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY ts DESC, seq DESC) = 1
), valued AS (
    SELECT *, (cash + held * price)::DECIMAL(38, 8) AS total_pnl FROM running
)
SELECT symbol, trade_date, trade_count,
       held::DECIMAL(28, 4) AS end_position, price::DECIMAL(18, 4) AS close_price, total_pnl,
       total_pnl - lag(total_pnl, 1, 0) OVER (PARTITION BY symbol ORDER BY trade_date) AS day_pnl
FROM valued
