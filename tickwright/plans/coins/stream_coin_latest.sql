SELECT symbol, day AS quote_date, close_price, market_cap,
       (close_price - open_price) / nullif(open_price, 0) * 100 AS percentage_change, topic, message_id
FROM coin_quotes
WHERE topic IN ('coin', 'realtime') AND symbol IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY day DESC, message_id DESC, record_no DESC) = 1
