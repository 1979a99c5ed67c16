SELECT ticker, trade_date, tick_id, tick_time, order_type, investor_type, volume, average_price, order_count,
       count(*) OVER (PARTITION BY ticker, trade_date) AS page_count
FROM timed_ticks
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY tick_time DESC, tick_id DESC) = 1
