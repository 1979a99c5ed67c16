SELECT *, (close_price - open_price) / open_price * 100 AS percentage_change
FROM (
    SELECT company, date_trunc('week', quote_date)::DATE AS week_start,
           arg_min(open_price, quote_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
           arg_max(close_price, quote_date) AS close_price,
           TRY_CAST(sum(if(volume >= 0, volume, 0)) AS BIGINT) AS volume, count(*)::INTEGER AS day_count
    FROM current_quotes
    WHERE COLUMNS('_price$') > 0 AND isfinite(COLUMNS('_price$'))
    GROUP BY company, week_start
)
