SELECT topic, partition_no, lag(offset_no) OVER w + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER w - 1 AS missing_count,
       lag(published_at) OVER w AS before_at, published_at AS after_at
FROM topic_messages
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY offset_no, message_id)
QUALIFY missing_count > 0
