SELECT ticker, trade_date, count(*) AS row_count, count(DISTINCT tick_id) AS tick_count,
       count(DISTINCT tick_id) FILTER (traded_at IS NULL) AS bad_time_count,
       count(DISTINCT tick_id) FILTER ((average_price > 0 AND isfinite(average_price)) IS NOT TRUE) AS bad_price_count,
       count(DISTINCT tick_id) FILTER ((volume > 0) IS NOT TRUE) AS bad_volume_count,
       count(DISTINCT tick_id) FILTER (delay_seconds > 600) AS late_count,
       max(delay_seconds) AS max_delay_seconds
FROM clocked_ticks
GROUP BY ticker, trade_date
