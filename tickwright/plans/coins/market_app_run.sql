SELECT 'coin_ingest' AS job, symbol AS instrument, count(*) AS row_count
FROM coin_quotes
WHERE topic = 'coin'
GROUP BY symbol
UNION ALL
SELECT 'daily_change', company, count(*)
FROM delivered_quotes
WHERE quote_date = DATE '2023-12-15'
GROUP BY company
