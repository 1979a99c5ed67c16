SELECT ticker, date_trunc('minute', traded_at) AS bar_time,
       first(average_price ORDER BY tick_time, tick_id) AS open_price,
       max(average_price) AS high_price, min(average_price) AS low_price,
       last(average_price ORDER BY tick_time, tick_id) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM trades
GROUP BY ticker, bar_time
