WITH marked AS (
    SELECT *, coalesce(traded_at > lag(traded_at) OVER w + INTERVAL 120 SECONDS, true) AS opens_burst
    FROM live_trades
    WINDOW w AS (PARTITION BY ticker ORDER BY traded_at, tick_id)
), numbered AS (
    SELECT *, sum(opens_burst::INTEGER) OVER (PARTITION BY ticker ORDER BY traded_at, tick_id) AS burst_no FROM marked
)
SELECT ticker, min(traded_at) AS burst_start, max(traded_at) AS burst_end, count(*) AS tick_count,
       sum(n.volume)::BIGINT AS volume, sum(average_price * n.volume) / sum(n.volume) AS vwap
FROM numbered n
GROUP BY ticker, burst_no
