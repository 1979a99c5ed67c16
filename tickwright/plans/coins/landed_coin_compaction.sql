SELECT symbol, quote_date, name, open_price, high_price, low_price, close_price, volume, market_cap, copy_count
FROM current_coin_quotes
