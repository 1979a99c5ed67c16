SELECT topic, coin,
       count(*) FILTER (is_success) AS delivered_count,
       count(*) FILTER (is_success IS NOT TRUE) AS failed_count,
       coalesce(sum(len(elements)), 0)::BIGINT AS record_count
FROM (
    SELECT 'coin' AS topic, coin, is_success, elements FROM history_answers
    UNION ALL
    SELECT 'realtime', coin, is_success, elements FROM page_answers
)
GROUP BY topic, coin
