SELECT company, percentage_change
FROM delivered_quotes
WHERE quote_date = DATE '2023-12-15'
