SELECT quote_date, grouping(sector) = 1 AS is_total, coalesce(sector, 'all') AS company_type, count(*) AS company_count,
       count(*) FILTER (change > 0) AS advancing, count(*) FILTER (change < 0) AS declining,
       avg(change) AS mean_change, median(change) AS median_change
FROM (SELECT *, coalesce(company_type, 'unknown') AS sector FROM daily_changes LEFT JOIN companies ON ticker = company)
GROUP BY GROUPING SETS ((quote_date, sector), (quote_date))
