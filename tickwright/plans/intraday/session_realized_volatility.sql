WITH periods AS (
    SELECT ticker, bar_time::DATE AS session_date, time_bucket(INTERVAL 5 MINUTES, bar_time) AS period_start,
           arg_max(close_price, bar_time) AS period_close,
           ln(period_close / lag(period_close) OVER (PARTITION BY ticker, session_date ORDER BY period_start)) AS r
    FROM current_bars
    WHERE close_price IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT ticker, session_date, count(r) AS return_count, sqrt(sum(r * r)) * 100 AS volatility_percent
FROM periods
GROUP BY ticker, session_date
