SELECT ticker, resolution_minutes, time_bucket(to_minutes(resolution_minutes), bar_time) AS period_start,
       arg_min(open_price, bar_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, bar_time) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS resolution_minutes FROM current_bars)
GROUP BY 1, 2, 3
