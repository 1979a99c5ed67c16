SELECT message_id, record_no, CASE WHEN published_at < TIMESTAMP '2023-12-13 12:00:00' THEN 1 ELSE 2 END AS run_no,
       symbol, quote_date, close_price
FROM coin_quotes JOIN topic_messages USING (topic, message_id)
WHERE topic = 'coin'
