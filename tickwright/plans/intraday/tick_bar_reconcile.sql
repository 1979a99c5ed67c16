WITH t AS (SELECT ticker, date_trunc('minute', traded_at) AS minute_time, sum(volume) AS volume FROM trades GROUP BY 1, 2),
     b AS (SELECT ticker, date_trunc('minute', bar_time) AS minute_time, sum(volume) AS volume FROM current_bars GROUP BY 1, 2)
SELECT ticker, minute_time::DATE AS session_date,
       count(*) FILTER (t.ticker = b.ticker) AS shared_minutes,
       count(*) FILTER (b.ticker IS NULL) AS tick_only_minutes,
       count(*) FILTER (t.ticker IS NULL) AS bar_only_minutes,
       coalesce(sum(t.volume), 0)::BIGINT AS tick_volume, coalesce(sum(b.volume), 0)::BIGINT AS bar_volume,
       tick_volume / nullif(bar_volume, 0) AS capture_ratio
FROM t FULL JOIN b USING (ticker, minute_time)
GROUP BY 1, 2
