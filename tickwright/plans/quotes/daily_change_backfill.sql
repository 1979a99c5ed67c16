SELECT quote_id, quote_date, company, percentage_change
FROM typed_quotes
WHERE quote_date IS NOT NULL
