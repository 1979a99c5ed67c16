WITH prices AS (
    SELECT company, date_trunc('week', quote_date)::DATE AS week, arg_max(adj_close, quote_date) AS price
    FROM current_quotes
    WHERE adj_close > 0 AND isfinite(adj_close)
    GROUP BY ALL
), members AS (
    SELECT p.week + 7 AS week_start, coalesce(later.price / p.price, 1) AS growth,
           row_number() OVER (PARTITION BY p.week ORDER BY p.price / earlier.price, p.company) AS place,
           count(*) OVER (PARTITION BY p.week) AS n
    FROM prices p
    JOIN prices earlier ON earlier.company = p.company AND earlier.week = p.week - 28
    LEFT JOIN prices later ON later.company = p.company AND later.week = p.week + 7
    WHERE p.week + 7 IN (SELECT week FROM prices)
)
SELECT *, product(week_growth) OVER (PARTITION BY portfolio_no ORDER BY week_start) AS equity
FROM (
    SELECT week_start, (5 * (place - 1) // n + 1)::INTEGER AS portfolio_no, count(*) AS company_count,
           avg(growth) AS week_growth
    FROM members
    GROUP BY ALL
)
