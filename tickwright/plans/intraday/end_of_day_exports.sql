SELECT 'company_quote_export' AS job, company AS instrument, count(*) AS row_count
FROM delivered_quotes WHERE company IS NOT NULL GROUP BY company
UNION ALL
SELECT 'typed_quotes_publish', company, count(*) FROM stock_quotes GROUP BY company
UNION ALL
SELECT DISTINCT 'ticker_summary_publish', ticker, 1 FROM keyed_bars
UNION ALL
SELECT 'tick_minute_snapshot', ticker, count(DISTINCT (trade_date, total_minutes)) FROM timed_ticks GROUP BY ticker
UNION ALL
SELECT 'monday_bars_export', ticker, count(DISTINCT bar_time) + count(*) - count(bar_time)
FROM minute_bars
WHERE trade_date = '2023-12-11' AND ticker IN (SELECT company FROM listed_stocks)
GROUP BY ticker
