SELECT list_id, quote_date, count(*) AS company_count, avg(change) AS mean_change,
       mean_change - max(market) AS excess_change, first(company ORDER BY change DESC, company) AS best_company
FROM listed_stocks
JOIN (SELECT *, avg(change) OVER (PARTITION BY quote_date) AS market FROM daily_changes) USING (company)
GROUP BY list_id, quote_date
