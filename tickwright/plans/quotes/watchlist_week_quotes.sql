SELECT list_id, company, quote_date, open_price, close_price, volume
FROM listed_stocks JOIN current_quotes USING (company)
WHERE quote_date BETWEEN DATE '2023-12-04' AND DATE '2023-12-08'
