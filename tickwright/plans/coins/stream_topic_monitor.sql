SELECT topic, date_trunc('hour', published_at) AS hour_start, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS byte_count,
       coalesce(sum(len(records)), 0)::BIGINT AS record_count,
       count(*) - count(records) AS unreadable_count, max(published_at) AS last_published_at
FROM messages
GROUP BY ALL
