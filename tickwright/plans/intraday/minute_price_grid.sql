WITH traded AS (
    SELECT ticker, date_trunc('minute', bar_time) AS minute_time, arg_max(close_price, bar_time) AS close_price,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM current_bars
    WHERE close_price IS NOT NULL
    GROUP BY 1, 2
), grid AS (
    SELECT ticker, unnest(generate_series(min(minute_time), max(minute_time), INTERVAL 1 MINUTE)) AS minute_time
    FROM traded t
    GROUP BY ticker, t.minute_time::DATE
)
SELECT g.ticker, g.minute_time, t.close_price, if(g.minute_time = t.minute_time, t.volume, 0) AS volume,
       date_diff('minute', t.minute_time, g.minute_time)::INTEGER AS stale_minutes
FROM grid g ASOF JOIN traded t ON g.ticker = t.ticker AND g.minute_time >= t.minute_time
