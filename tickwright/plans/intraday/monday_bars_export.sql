SELECT ticker, strftime(b.bar_time, '%Y-%m-%d %H:%M:%S') AS bar_time, open_price, high_price, low_price, close_price, volume
FROM minute_bars b
WHERE trade_date = date_trunc('week', DATE '2023-12-15') AND ticker IN (SELECT company FROM listed_stocks)
QUALIFY b.bar_time IS NULL OR row_number() OVER (PARTITION BY ticker, b.bar_time ORDER BY bar_id DESC) = 1
