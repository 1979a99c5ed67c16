WITH priced AS (
    SELECT * FROM current_coin_quotes
    WHERE close_price > 0 AND isfinite(close_price) AND market_cap > 0 AND isfinite(market_cap)
), days AS (
    SELECT t.quote_date, count(*) AS member_count,
           sum((t.close_price - y.close_price) / y.close_price * 100 * y.market_cap) / sum(y.market_cap) AS return_percent
    FROM priced t JOIN priced y ON y.symbol = t.symbol AND y.quote_date = t.quote_date - 1
    GROUP BY t.quote_date
)
SELECT *, 100 * product(1 + return_percent / 100) OVER (ORDER BY quote_date) AS index_level
FROM days
