SELECT company, quote_date, lag(quote_date) OVER w AS previous_date,
       (adj_close / close_price) / lag(adj_close / close_price) OVER w AS factor_ratio,
       CASE WHEN factor_ratio >= 1.25 THEN 'split' WHEN factor_ratio > 1 THEN 'dividend' ELSE 'reverse' END AS event_kind
FROM current_quotes
WHERE close_price > 0 AND isfinite(close_price) AND adj_close > 0 AND isfinite(adj_close)
WINDOW w AS (PARTITION BY company ORDER BY quote_date)
QUALIFY abs(factor_ratio - 1) > 0.001
