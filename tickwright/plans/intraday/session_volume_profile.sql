WITH daily_slots AS (
    SELECT ticker, trade_date, (floor(total_minutes / 15) * 15)::INTEGER AS slot_minute, sum(volume) AS slot_volume,
           slot_volume / sum(slot_volume) OVER (PARTITION BY ticker, trade_date) AS share,
           count(DISTINCT trade_date) OVER (PARTITION BY ticker) AS days
    FROM trades
    GROUP BY ticker, trade_date, slot_minute
)
SELECT ticker, slot_minute, sum(slot_volume)::BIGINT AS total_volume, count(*) AS active_days,
       sum(share) / max(days) AS mean_share,
       sum(mean_share) OVER (PARTITION BY ticker ORDER BY slot_minute) AS cumulative_share
FROM daily_slots
GROUP BY ticker, slot_minute
