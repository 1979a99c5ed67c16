SELECT company, quote_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM delivered_quotes
WHERE company IS NOT NULL
