SELECT message_id, topic, partition_no, offset_no,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
            WHEN try(decode(msg_value)) IS NULL THEN 'not_utf8'
            WHEN document IS NULL THEN 'not_json'
            ELSE 'wrong_shape' END AS reason,
       octet_length(msg_value) AS byte_count
FROM messages
WHERE topic IN ('coin', 'realtime') AND records IS NULL
