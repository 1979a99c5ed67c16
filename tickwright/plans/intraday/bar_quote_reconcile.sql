WITH sessions AS (
    SELECT ticker, bar_time::DATE AS session_date, arg_max(close_price, bar_time) AS bar_close,
           sum(volume)::BIGINT AS bar_volume
    FROM current_bars
    GROUP BY 1, 2
)
SELECT s.*, if(q.close_price > 0 AND isfinite(q.close_price), q.close_price, NULL) AS quote_close,
       q.volume AS quote_volume, (bar_close - quote_close) / quote_close * 100 AS close_gap_percent,
       bar_volume / nullif(quote_volume, 0) AS volume_ratio
FROM sessions s LEFT JOIN current_quotes q ON q.company = s.ticker AND q.quote_date = s.session_date
