SELECT (row_number() OVER (ORDER BY quote_date DESC NULLS LAST, company NULLS LAST, quote_id))::INTEGER AS row_no,
       quote_id, company, quote_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM typed_quotes
QUALIFY row_no <= 35
