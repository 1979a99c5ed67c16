SELECT unnest(['monitor', 'index']) AS sink, message_id, len(quotes)::INTEGER AS record_count, quotes AS json_data
FROM messages
WHERE topic = 'realtime'
