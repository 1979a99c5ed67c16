SELECT company, count(*) AS row_count, count(DISTINCT quote_date) AS day_count,
       min(quote_date) AS first_date, max(quote_date) AS last_date, count(ticker) > 0 AS is_listed
FROM typed_quotes LEFT JOIN companies ON ticker = company
GROUP BY company
