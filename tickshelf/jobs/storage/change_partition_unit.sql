SELECT unit, date_trunc(unit, ts)::TIMESTAMP AS partition_start, count(*) AS row_count,
       first(seq ORDER BY ts, seq) AS first_seq, last(seq ORDER BY ts, seq) AS last_seq
FROM (SELECT unnest(['week', 'year']) AS unit, ts, seq FROM trades WHERE ts IS NOT NULL)
GROUP BY ALL
