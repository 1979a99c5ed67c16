SELECT t.tick_id, t.ticker, t.trade_date, q.quote_date AS reference_date, q.close_price AS reference_close,
       (t.average_price - q.close_price) / q.close_price * 100 AS move_percent
FROM trades t
ASOF JOIN (SELECT * FROM current_quotes WHERE close_price > 0 AND isfinite(close_price)) q
    ON q.company = t.ticker AND t.trade_date > q.quote_date
WHERE abs(move_percent) >= 5
