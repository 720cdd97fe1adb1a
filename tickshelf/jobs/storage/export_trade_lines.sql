SELECT coalesce(regexp_replace(symbol, '[\r\n]', ' ', 'g'), 'null')
           || ' [price=' || coalesce(if(isnan(price), 'NaN', price::VARCHAR), 'null')
           || ', amount=' || coalesce(if(isnan(amount), 'NaN', amount::VARCHAR), 'null')
           || ', timestamp=' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') || ']' AS line
FROM trades
WHERE ts IS NOT NULL
