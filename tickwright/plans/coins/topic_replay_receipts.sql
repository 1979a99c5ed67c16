SELECT message_id, topic, partition_no, byte_count, outcome,
       CASE WHEN outcome = 'delivered'
            THEN row_number() OVER (PARTITION BY topic, partition_no, outcome ORDER BY offset_no, message_id)
       END AS delivery_no
FROM (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS byte_count,
           CASE WHEN topic NOT IN ('coin', 'realtime') THEN 'unknown_topic'
                WHEN byte_count > 20000 THEN 'too_large'
                ELSE 'delivered' END AS outcome
    FROM topic_messages
)
