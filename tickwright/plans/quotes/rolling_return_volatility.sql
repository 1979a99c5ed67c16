WITH returns AS (
    SELECT company, quote_date, (adj_close - lag(adj_close) OVER w) / lag(adj_close) OVER w * 100 AS return_percent
    FROM current_quotes
    WHERE adj_close > 0 AND isfinite(adj_close)
    WINDOW w AS (PARTITION BY company ORDER BY quote_date)
)
SELECT *, CASE WHEN count(return_percent) OVER recent = 20 THEN stddev_samp(return_percent) OVER recent END AS volatility
FROM returns
WINDOW recent AS (PARTITION BY company ORDER BY quote_date ROWS 19 PRECEDING)
