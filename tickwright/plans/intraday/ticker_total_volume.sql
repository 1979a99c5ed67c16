SELECT ticker, coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume
FROM (SELECT DISTINCT * FROM stock_ticks WHERE ticker IS NOT NULL)
GROUP BY ticker
