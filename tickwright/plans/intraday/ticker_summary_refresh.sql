WITH known AS (
    SELECT b.*, l.load_date
    FROM (SELECT DISTINCT ticker, received_at::DATE AS load_date FROM keyed_bars) l
    JOIN keyed_bars b ON b.ticker = l.ticker AND b.received_at::DATE <= l.load_date
    QUALIFY row_number() OVER (PARTITION BY b.ticker, l.load_date, b.bar_time ORDER BY b.bar_id DESC) = 1
)
SELECT ticker, load_date, count(*) AS bar_count, sum(volume)::BIGINT AS total_volume,
       max(high_price) AS max_high, min(low_price) AS min_low,
       (arg_max(open_price, bar_time) - arg_min(open_price, bar_time)) / arg_min(open_price, bar_time) * 100 AS growth
FROM known
GROUP BY ticker, load_date
