SELECT ticker, time_bucket(INTERVAL 5 MINUTES, traded_at) AS window_start,
       first(average_price ORDER BY traded_at, tick_id) AS open_price,
       max(average_price) AS high_price, min(average_price) AS low_price,
       last(average_price ORDER BY traded_at, tick_id) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM live_trades
GROUP BY ticker, window_start
