WITH averaged AS (
    SELECT company, quote_date,
           avg(close_price) OVER (PARTITION BY company ORDER BY quote_date ROWS 4 PRECEDING) AS short_average,
           avg(close_price) OVER (PARTITION BY company ORDER BY quote_date ROWS 19 PRECEDING) AS long_average
    FROM current_quotes
    WHERE close_price > 0 AND isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY quote_date) >= 20
)
SELECT company, quote_date, if(short_average > long_average, 'up', 'down') AS direction, short_average, long_average
FROM averaged
WHERE abs(short_average - long_average) > 1e-9 * long_average
QUALIFY direction <> lag(direction) OVER (PARTITION BY company ORDER BY quote_date)
