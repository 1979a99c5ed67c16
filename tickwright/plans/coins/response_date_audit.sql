SELECT coin, sum(len(elements))::BIGINT AS record_count, sum(len(days))::BIGINT AS valid_count,
       sum(len(list_filter(elements, lambda r: (r ->> 'Date') IS NULL)))::BIGINT AS missing_count,
       record_count - valid_count - missing_count AS malformed_count,
       min(list_min(days))::DATE AS first_day, max(list_max(days))::DATE AS last_day
FROM answers
WHERE is_success
GROUP BY coin
