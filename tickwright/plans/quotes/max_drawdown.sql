WITH falls AS (
    SELECT company, quote_date, adj_close, max(adj_close) OVER (PARTITION BY company ORDER BY quote_date) AS peak,
           (peak - adj_close) / peak * 100 AS drawdown
    FROM current_quotes
    WHERE adj_close > 0 AND isfinite(adj_close)
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY company ORDER BY drawdown DESC, quote_date) = 1
)
SELECT t.company, t.drawdown AS drawdown_percent, min(high.quote_date) AS peak_date,
       CASE WHEN t.drawdown > 0 THEN t.quote_date END AS trough_date,
       min(high.quote_date) FILTER (high.quote_date > t.quote_date) AS recovery_date
FROM troughs t LEFT JOIN falls high ON high.company = t.company AND high.adj_close >= t.peak AND t.drawdown > 0
GROUP BY t.company, t.drawdown, t.quote_date
