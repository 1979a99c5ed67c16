SELECT name, symbol, quote_date, open_price, high_price, low_price, close_price, volume, market_cap
FROM coin_quotes
WHERE topic = 'coin'
