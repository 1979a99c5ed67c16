SELECT t.tick_id, b.bar_id, t.ticker, t.average_price, b.low_price, b.high_price
FROM live_trades t
JOIN keyed_bars b ON b.ticker = t.ticker AND t.traded_at >= b.bar_time AND t.traded_at < b.bar_time + INTERVAL 60 SECONDS
WHERE b.low_price IS NOT NULL AND b.high_price IS NOT NULL
  AND abs(epoch_us(b.received_at) - epoch_us(b.bar_time)) <= 600e6
  AND (t.average_price < b.low_price OR t.average_price > b.high_price)
