SELECT ticker, trade_date, total_minutes, tick_time, order_type, investor_type, volume, average_price,
       order_count, prev_price_change
FROM timed_ticks
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, total_minutes ORDER BY tick_time DESC, tick_id DESC) = 1
