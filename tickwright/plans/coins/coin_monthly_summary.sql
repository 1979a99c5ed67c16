WITH priced AS (
    SELECT symbol, quote_date, volume,
           CASE WHEN COLUMNS('_price$') > 0 AND isfinite(COLUMNS('_price$')) THEN COLUMNS('_price$') END
    FROM current_coin_quotes
)
SELECT symbol, date_trunc('month', quote_date)::DATE AS month_start, count(*) AS day_count, sum(volume) AS total_volume,
       max(high_price) AS max_high, min(low_price) AS min_low,
       (max_high - min_low) / min_low * 100 AS price_range_percent,
       (arg_max(open_price, quote_date) - arg_min(open_price, quote_date)) / arg_min(open_price, quote_date) * 100 AS growth
FROM priced
GROUP BY symbol, month_start
