SELECT message_id, records[1] ->> 'Symbol' AS symbol,
       CASE WHEN regexp_full_match(records[1] ->> 'time', '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN records[1] ->> 'time' END AS first_time,
       (hour(first_time::TIME) * 60 + minute(first_time::TIME) - 555)::INTEGER AS total_minutes
FROM messages
WHERE topic = 'realtime'
