SELECT ticker, company_type, sum(volume)::BIGINT AS total_volume, max(high_price) AS max_high, min(low_price) AS min_low,
       strftime(min(bar_time), '%Y-%m-%d %H:%M:%S') AS first_time, arg_min(open_price, bar_time) AS first_open_value,
       strftime(max(bar_time), '%Y-%m-%d %H:%M:%S') AS end_time, arg_max(open_price, bar_time) AS end_open_value,
       (max_high - min_low) / min_low * 100 AS price_range_percent,
       (end_open_value - first_open_value) / first_open_value * 100 AS growth
FROM current_bars LEFT JOIN companies USING (ticker)
GROUP BY ticker, company_type
