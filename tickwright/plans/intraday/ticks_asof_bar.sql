SELECT t.tick_id, t.ticker, b.bar_time, b.close_price AS bar_close,
       (t.average_price - b.close_price) / b.close_price * 100 AS move_percent
FROM trades t
ASOF LEFT JOIN (SELECT * FROM current_bars WHERE close_price IS NOT NULL) b
    ON b.ticker = t.ticker AND b.bar_time::DATE = t.trade_date AND t.traded_at >= b.bar_time + INTERVAL 60 SECONDS
