WITH RECURSIVE closes AS (
    SELECT company, quote_date, close_price, row_number() OVER (PARTITION BY company ORDER BY quote_date) AS step
    FROM current_quotes
    WHERE close_price > 0 AND isfinite(close_price)
), smoothed(company, step, quote_date, fast, slow, signal) AS (
    SELECT company, step, quote_date, close_price, close_price, 0::DOUBLE FROM closes WHERE step = 1
    UNION ALL
    SELECT c.company, c.step, c.quote_date,
           fast + (close_price - fast) * 2 / 13 AS next_fast, slow + (close_price - slow) * 2 / 27 AS next_slow,
           signal + (next_fast - next_slow - signal) * 2 / 10
    FROM smoothed s JOIN closes c ON c.company = s.company AND c.step = s.step + 1
)
SELECT company, quote_date, fast AS fast_average, slow AS slow_average, fast - slow AS macd, signal AS signal_line
FROM smoothed
