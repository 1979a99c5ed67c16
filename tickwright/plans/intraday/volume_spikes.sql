SELECT ticker, bar_time, volume, sum(volume) OVER w / 20 AS baseline_volume, volume / baseline_volume AS spike_ratio
FROM current_bars
WHERE volume >= 0
WINDOW w AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND sum(volume) OVER w > 0 AND volume::HUGEINT * 20 > 5 * sum(volume) OVER w
