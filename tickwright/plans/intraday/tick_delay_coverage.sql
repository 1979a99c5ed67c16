SELECT trade_date, limit_seconds, count(DISTINCT tick_id) FILTER (abs(delay_seconds) <= limit_seconds) AS kept_count,
       count(DISTINCT tick_id) AS tick_count, kept_count / tick_count AS kept_share
FROM (SELECT *, unnest([5, 60, 600, 3600, 86400]) AS limit_seconds FROM clocked_ticks WHERE traded_at IS NOT NULL)
GROUP BY trade_date, limit_seconds
