SELECT tick_id, ticker, trade_date, (sum(volume) OVER w)::BIGINT AS cumulative_volume,
       sum(average_price * volume) OVER w / cumulative_volume AS vwap
FROM trades
WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY tick_time, tick_id)
